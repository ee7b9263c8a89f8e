"""Crash recovery tests: rerunning a job interrupted after any write must match an uninterrupted run."""

import itertools
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civiclake.catalog import JOBS
from tests.support import Landing, stop_after

# Handover batches are upserts and may be queued twice; the other folders hold no live output.
IGNORED_FOLDERS = {"handover", "_archive", "_streams", "_state"}


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    landing = Landing(tmp_path_factory.mktemp("stops"))
    landing.add("tenants", [{"client": "north", "questionnaire_ids": [1]}])
    landing.add(
        "model_calls",
        [{"ts": datetime(2025, month, 14)} for month in (1, 3, 10, 10, 12)],
    )
    landing.add(
        "invoice_lines", [{"id": 1, "account_id": {"name": "706"}, "debit": 1.0}]
    )
    invoices = [{"id": month, "invoice_date": f"2025-0{month}-01"} for month in (1, 2)]
    landing.add(
        "invoices",
        invoices,
        move_type="out_invoice",
        partner_id={"name": "Town"},
        line_ids=[1],
    )
    landing.add(
        "deployments",
        [{"polled_at": datetime(2025, 10, 15), "status": {"version": "2"}}],
    )
    landing.add_objects("identity_user", [{"lastName": "Made up for the test"}])
    responses = [{"site_id": 1, "body": [{"url": "/"}]}, {"site_id": 2, "body": None}]
    landing.add(
        "web_reports",
        responses,
        client="north",
        report="pages",
        report_day=date(2025, 10, 14),
    )
    answer = {
        "session_token": "s",
        "position": 1,
        "question_title": "Q",
        "question_type": "single_option",
    }
    landing.add(
        "form_answers", [answer], client="north", questionnaire_id=1, answer_id=1
    )
    landing.add_objects("sheet_tables", [["Mobilite"]], parent="eco")
    landing.declare_columns("eco", "Mobilite", {"Transport": "RefList:Modes"})
    landing.add_records("eco", "Mobilite", [(1, {"Transport": ["L", 2]})])
    landing.add("platform_users", [{"client": "north", "id": 1}])
    return landing.path


def snapshot_outputs(root: Path) -> Counter:
    """Count the Parquet rows (by directory) and CSV file contents (by path) under ``root``."""
    snapshot: Counter = Counter()
    for file in root.rglob("*"):
        relative_path = file.relative_to(root)
        if IGNORED_FOLDERS & set(relative_path.parts):
            continue
        if file.suffix == ".parquet":
            snapshot.update(
                (str(relative_path.parent), repr(row))
                for row in pq.ParquetFile(file).read().to_pylist()
            )
        elif file.suffix == ".csv":
            snapshot[str(relative_path), file.read_text()] += 1
    return snapshot


@pytest.mark.parametrize(
    "name",
    [
        "call_partition_routing",
        "usage_daily_maintenance",
        "web_report_day_load",
        "ledger_export",
        "platform_inventory_sync",
        "prospect_sync",
        "nightly_tenant_run",
        "stream_daily_usage",
        "stream_version_history",
        "crossclient_refresh",
        "sheet_dump_document",
        "usage_backfill",
        "web_report_backfill",
    ],
)
def test_rerun_after_interruption_matches_uninterrupted_run(
    spark, source_dir, tmp_path, name
):
    rerun_snapshots = []
    # The refresh performs 18 equivalent writes, and backfilling an empty table performs only one.
    for max_writes in itertools.count(1, 9 if name == "crossclient_refresh" else 1):
        output_dir = tmp_path / str(max_writes)
        if name == "usage_backfill":
            JOBS[name](spark, source_dir, str(output_dir))
        with stop_after(max_writes) as blocked_writes:
            JOBS[name](spark, source_dir, str(output_dir))
        if not blocked_writes:
            break
        JOBS[name](spark, source_dir, str(output_dir))
        rerun_snapshots.append(snapshot_outputs(output_dir))
    expected_snapshot = snapshot_outputs(output_dir)
    assert expected_snapshot and rerun_snapshots
    assert rerun_snapshots == [expected_snapshot] * len(rerun_snapshots)
