"""Tests for unpacking raw responses into landing tables. All responses are synthetic."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from civiclake.plans.ledger.export import ledger_export
from civiclake.plans.platforms.polls import deployment_flatten
from civiclake.sources.landing import read_source, verify_sources
from civiclake.streaming.unpacking import unpack_responses
from tests.support import collect_sorted_rows

INVOICE = {
    "id": 1,
    "name": "F1",
    "move_type": "out_invoice",
    "invoice_date": "2025-01-31",
    "line_ids": [10, 11],
}


@pytest.fixture
def unpack(spark, warehouse, tmp_path):
    """Return a function that adds responses to the input directory and runs the unpacking job."""
    responses_dir = tmp_path / "responses"
    responses_dir.mkdir()

    def run(*responses: tuple[str, object]) -> dict[str, int]:
        for kind, body in responses:
            response_id = len(list(responses_dir.iterdir()))
            text = body if isinstance(body, str) else json.dumps(body)
            record = {
                "response_id": response_id,
                "kind": kind,
                "parent": "p",
                "table_id": "T",
                "body": text,
            }
            (responses_dir / f"{response_id}.json").write_text(
                json.dumps(record | {"fetched_at": "2025-03-09T02:15:00"})
            )
        return dict(unpack_responses(spark, str(tmp_path), warehouse.root).collect())

    return run


def test_invoices_keep_latest_state_and_parse_false_as_null(spark, warehouse, unpack):
    lines = [
        {"id": 10, "debit": 5, "credit": 0.0, "account_id": [7, "411 Clients"]},
        {"id": 11, "account_id": False},
    ]
    unpack(
        ("invoice", [INVOICE | {"partner_id": False, "invoice_date": False}]),
        ("invoice_line", lines),
    )
    assert collect_sorted_rows(
        read_source(spark, warehouse.root, "invoices"), "partner_id", "invoice_date"
    ) == [(None, None)]
    unpack(("invoice", [INVOICE | {"partner_id": [3, "Town"]}]))
    assert collect_sorted_rows(
        ledger_export(spark, warehouse.root), "code", "libelle", "debit"
    ) == [("411", "Facture - Town", 5.0)]


def test_log_tables_append_only_new_items_and_feed_downstream_jobs(
    spark, warehouse, unpack
):
    ready_condition = {
        "type": "Ready",
        "status": "True",
        "lastTransitionTime": "2025-03-01T00:00:00Z",
    }
    records = ("sheet_record", {"records": [{"id": 4, "fields": {"a": 1}}]})
    unpack(
        records,
        ("deployment", {"items": [{"status": {"conditions": [ready_condition]}}]}),
        ("help_article", "<html>"),
    )
    counts = unpack(
        records,
        ("help_article", {"articles": {"items": [{"id": "x"}]}}),
        ("sheet_tables", ["T"]),
    )

    assert counts == {
        "sheet_records": 2,
        "deployments": 1,
        "invoices": 0,
        "invoice_lines": 0,
        "api_objects": 2,
    }
    verify_sources(spark, warehouse.root, *counts)
    assert collect_sorted_rows(
        read_source(spark, warehouse.root, "api_objects"), "body"
    ) == [('["T"]',), ('{"id":"x"}',)]
    assert collect_sorted_rows(
        deployment_flatten(spark, warehouse.root),
        "polled_at",
        "ready",
        "last_transition_time",
    ) == [(datetime(2025, 3, 9, 2, 15), "True", "2025-03-01T00:00:00Z")]
    assert collect_sorted_rows(
        warehouse.table("unreadable_responses").read(), "body"
    ) == [("<html>",)]


def test_duplicate_response_adds_no_rows(tmp_path, unpack):
    counts = unpack(("sheet_record", {"records": [{"id": 4, "fields": {}}]}))
    shutil.copy(
        tmp_path / "responses" / "0.json", tmp_path / "responses" / "again.json"
    )
    assert unpack() == counts


def test_invalid_record_id_quarantines_only_its_response(warehouse, unpack):
    counts = unpack(
        *[
            ("sheet_record", {"records": [{"id": 1}, {"id": second_id}]})
            for second_id in ("two", 2)
        ]
    )
    assert counts["sheet_records"] == 2
    assert collect_sorted_rows(
        warehouse.table("unreadable_responses").read(), "response_id"
    ) == [(0,)]


def test_large_response_is_fully_ingested_with_contiguous_sequence_numbers(
    spark, warehouse, unpack
):
    unpack(("bi_card", [0] * 1_000_001), ("bi_card", [1, 1]))
    unpack(("bi_card", [2]))
    stats_df = (
        read_source(spark, warehouse.root, "api_objects")
        .groupBy("body")
        .agg({"seq": "max", "*": "count"})
    )
    assert collect_sorted_rows(stats_df, "body", "count(1)", "max(seq)") == [
        ("0", 1_000_001, 1_000_000),
        ("1", 2, 1_000_002),
        ("2", 1, 1_000_003),
    ]


def test_invoice_upsert_rewrites_only_affected_id_range_partition(warehouse, unpack):
    unpack(("invoice", [INVOICE, INVOICE | {"id": 5_000_000}]))
    unaffected_files = set(
        Path(warehouse.root).glob("invoices.parquet/id_range=0/*.parquet")
    )
    assert unpack(("invoice", [INVOICE | {"id": 5_000_001}]))["invoices"] == 3
    assert unaffected_files and all(file.exists() for file in unaffected_files)
