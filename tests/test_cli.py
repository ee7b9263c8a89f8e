"""Tests for the command-line interface."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from civiclake import cli
from civiclake.catalog import JOBS, MAINTENANCE_COMMANDS
from civiclake.errors import DeliveryError
from civiclake.plans.sync.prospects import prospect_outbox
from civiclake.runs import failure_outbox, job_runs
from civiclake.sources.landing import read_source, verify_sources
from tests.support import collect_sorted_rows

PARSER = cli.build_parser(now=datetime(2030, 1, 1, 2))


def test_help_lists_every_job():
    assert all(name in PARSER.format_help() for name in JOBS | MAINTENANCE_COMMANDS)


def test_docs_list_every_job():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in JOBS | MAINTENANCE_COMMANDS if f"`{name}`" not in text
    ] == []


def test_date_options_default_relative_to_current_time():
    args = PARSER.parse_args(
        [
            "usage_backfill",
            "--source",
            "in",
            "--output",
            "out",
            "--first-day",
            "2029-12-01",
        ]
    )
    assert (args.first_day, args.last_day) == (date(2029, 12, 1), date(2029, 12, 31))


def test_job_requires_output_option():
    with pytest.raises(SystemExit):
        PARSER.parse_args(["ledger_export", "--source", "in"])


def test_query_result_is_printed_or_written(spark, landing, warehouse, capsys):
    landing.add("tenants", [{"client": "north"}])
    cli.run(spark, PARSER.parse_args(["dashboard_names", "--source", landing.path]))
    assert "North" in capsys.readouterr().out
    cli.run(
        spark,
        PARSER.parse_args(
            ["dashboard_names", "--source", landing.path, "--output", warehouse.root]
        ),
    )
    assert collect_sorted_rows(
        warehouse.table("dashboard_names").read(), "display_name"
    ) == [("North",)]


def test_options_are_passed_to_job(spark, landing, warehouse):
    landing.add("tenants", [{"client": "north", "questionnaire_ids": [1]}])
    command = [
        "questionnaire_filters",
        "--source",
        landing.path,
        "--output",
        warehouse.root,
    ]
    cli.run(
        spark, PARSER.parse_args([*command, "--questionnaire-ids", '{"north": [7]}'])
    )
    assert collect_sorted_rows(
        warehouse.table("failed_questionnaires").read(), "questionnaire_id"
    ) == [(7,)]


def test_jdbc_reads_and_writes_use_connection_properties(
    spark, landing, warehouse, tmp_path, monkeypatch
):
    def fake_read_jdbc(_, url, table, *partition_args, properties):
        calls.append((url, properties["user"]))
        return spark.range(5, 6).selectExpr(
            "id", "'Ada' AS name" if partition_args else "id"
        )

    calls = []
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read_jdbc)
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda _, url, table, mode, options: calls.append((table, options["user"])),
    )
    landing.add("tenants", [{"client": "north", "database_name": "north_db"}])
    # The server and user are dummy test values.
    (tmp_path / "login.json").write_text('{"user": "reader"}')
    base_args = [
        "--source",
        landing.path,
        "--output",
        warehouse.root,
        "--properties",
        str(tmp_path / "login.json"),
    ]
    ingest_args = [
        "--server-url",
        "jdbc:x://db.example",
        "--table",
        "prod.users",
        "--name",
        "platform_users",
    ]
    cli.run(
        spark, PARSER.parse_args(["land_tenant_databases", *base_args, *ingest_args])
    )
    cli.run(
        spark,
        PARSER.parse_args(
            [
                "dashboard_names",
                *base_args,
                "--to-database",
                "jdbc:x://db.example/bi",
                "names",
            ]
        ),
    )
    assert calls[1:] == [
        ("jdbc:x://db.example/north_db", "reader"),
        ("names", "reader"),
    ]
    verify_sources(spark, warehouse.root, "platform_users")
    assert collect_sorted_rows(
        read_source(spark, warehouse.root, "platform_users"), "client", "id", "name"
    ) == [("north", 5, "Ada")]


def test_queues_are_delivered_through_configured_sender(spark, landing, warehouse):
    landing.add_objects("identity_user", [{"lastName": "Made up for the test"}])
    cli.run(
        spark,
        PARSER.parse_args(
            ["prospect_sync", "--source", landing.path, "--output", warehouse.root]
        ),
    )
    drain_args = [
        "drain_outbox",
        "--output",
        warehouse.root,
        "--outbox",
        "new_prospects",
        "--sender",
    ]
    with pytest.raises(DeliveryError):
        cli.run(spark, PARSER.parse_args([*drain_args, "json:loads"]))
    cli.run(spark, PARSER.parse_args([*drain_args, "json:dumps"]))
    assert prospect_outbox(warehouse).pending().isEmpty()
    handover_args = [
        "deliver_handover",
        "--output",
        warehouse.root,
        "--table",
        "prospects",
        "--sender",
        "json:loads",
    ]
    cli.run(spark, PARSER.parse_args(handover_args))
    assert collect_sorted_rows(
        job_runs(warehouse).filter("error IS NOT NULL"), "job"
    ) == [("drain_outbox",)]


def test_runs_are_recorded_and_failure_enqueues_alert(spark, landing, warehouse):
    command = ["usage_backfill", "--source", landing.path, "--output", warehouse.root]
    cli.run(spark, PARSER.parse_args(command))
    with pytest.raises(ValueError, match="lies after"):
        cli.run(spark, PARSER.parse_args([*command, "--first-day", "2031-01-01"]))

    reason = "the first day 2031-01-01 lies after the last day 2029-12-31"
    assert collect_sorted_rows(job_runs(warehouse), "job", "error") == [
        ("usage_backfill", None),
        ("usage_backfill", reason),
    ]
    ((alert,),) = collect_sorted_rows(
        failure_outbox(warehouse, "usage_backfill").read(), "payload"
    )
    assert all(
        part in json.loads(alert)["text"]
        for part in ("usage_backfill", "first_day=2031-01-01", reason)
    )
