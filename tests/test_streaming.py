"""Streams give the results of their SQL, however the rows are cut into batches, ordered and interrupted."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civiclake.plans.platforms.duckdb_sql import STREAM_VERSION_HISTORY
from civiclake.plans.sync.duckdb_sql import STREAM_NEW_PROSPECTS
from civiclake.plans.sync.prospects import prospect_sync
from civiclake.plans.tenants.duckdb_sql import STREAM_PARTICIPATION_COUNTS
from civiclake.plans.usage.duckdb_sql import (
    STREAM_CALL_INGEST,
    STREAM_DAILY_USAGE,
    STREAM_MODEL_HEALTH,
)
from civiclake.plans.web.duckdb_sql import STREAM_REPORT_LOAD
from civiclake.streaming import feeds, monitors, rollups, versions
from tests.support import assert_matches_sql, collect_sorted_rows, stop_after

STREAMS = [
    (rollups.stream_daily_usage, STREAM_DAILY_USAGE, "model_calls"),
    (
        rollups.stream_participation_counts,
        STREAM_PARTICIPATION_COUNTS,
        "participations",
    ),
    (monitors.stream_model_health, STREAM_MODEL_HEALTH, "model_calls"),
    (feeds.stream_call_ingest, STREAM_CALL_INGEST, "model_calls"),
    (feeds.stream_report_load, STREAM_REPORT_LOAD, "web_reports"),
    (feeds.stream_new_prospects, STREAM_NEW_PROSPECTS, "api_objects"),
    (versions.stream_version_history, STREAM_VERSION_HISTORY, "deployments"),
]


@pytest.mark.parametrize(
    ("stream", "statement", "source"),
    STREAMS,
    ids=[stream.__name__ for stream, *_ in STREAMS],
)
def test_shuffled_arrivals_with_a_stop_and_a_replayed_batch(
    spark, samples, landing, warehouse, tmp_path, stream, statement, source
):
    def sample(name: str) -> list[dict]:
        return pq.read_table(samples / "sf0.001" / f"{name}.parquet").to_pylist()

    for standing in ("platform_records", "sheet_records"):
        landing.add(standing, sample(standing))
    rows = sample(source)
    random.Random(7).shuffle(rows)

    landing.add(source, rows[0::3])
    stream(spark, landing.path, warehouse.root)
    # Without its commit marker, Spark delivers the batch again although all of it was applied.
    for marker in tmp_path.glob("warehouse/_streams/*/commits/*"):
        marker.unlink()
    landing.add(source, rows[1::3])
    landing.add(source, rows[2::3])
    with stop_after(1):
        stream(spark, landing.path, warehouse.root, files_per_batch=1)
    assert_matches_sql(
        stream(spark, landing.path, warehouse.root, files_per_batch=1),
        statement,
        landing.path,
    )


def test_a_file_counts_however_old_it_is_when_it_lands(spark, landing, warehouse):
    landing.add("model_calls", [{"call_id": 1}])
    feeds.stream_call_ingest(spark, landing.path, warehouse.root)
    landing.add("model_calls", [{"call_id": 2}])
    long_ago = datetime(2001, 1, 1).timestamp()
    os.utime(
        max(Path(landing.path, "model_calls.parquet").iterdir()), (long_ago, long_ago)
    )
    assert collect_sorted_rows(
        feeds.stream_call_ingest(spark, landing.path, warehouse.root), "calls"
    ) == [(2,)]


def test_a_late_poll_corrects_recorded_changes(spark, landing, warehouse):
    def poll(minute: int, version: str) -> list[tuple]:
        landing.add(
            "deployments",
            [
                {
                    "polled_at": datetime(2025, 1, 1, 0, minute),
                    "status": {"version": version},
                }
            ],
        )
        history = versions.stream_version_history(spark, landing.path, warehouse.root)
        return collect_sorted_rows(
            history.selectExpr("minute(update_date)", "previous_version", "new_version")
        )

    poll(0, "1")
    assert poll(30, "2") == [(0, "", "1"), (30, "1", "2")]
    assert poll(15, "2") == [(0, "", "1"), (15, "1", "2")]
    assert poll(45, "1") == [(0, "", "1"), (15, "1", "2"), (45, "2", "1")]


def test_a_late_poll_is_replayed_from_its_day_and_can_empty_a_later_one(
    spark, landing, warehouse
):
    for day, version in [(1, "1"), (3, "2"), (2, "2")]:
        landing.add(
            "deployments",
            [{"polled_at": datetime(2025, 1, day), "status": {"version": version}}],
        )
        history = versions.stream_version_history(spark, landing.path, warehouse.root)
    changes = history.selectExpr("day(update_date)", "previous_version", "new_version")
    assert collect_sorted_rows(changes) == [(1, "", "1"), (2, "1", "2")]


def test_state_after_many_batches_holds_two_rows_per_key_and_latency_at_most(
    spark, landing, warehouse
):
    for _ in range(5):
        landing.add(
            "model_calls",
            [{"latency_ms": latency} for latency in range(20)],
            ts=datetime(2025, 1, 1),
        )
    usage = rollups.stream_daily_usage(
        spark, landing.path, warehouse.root, files_per_batch=1
    )
    assert collect_sorted_rows(usage, "calls", "p95_latency_ms") == [(100, 18)]
    state = warehouse.section("_state").table("daily_usage").read()
    assert collect_sorted_rows(state.groupBy("batch", "calls").count()) == [
        (4, 4, 20),
        (5, 1, 20),
    ]


def test_hourly_health_counts_a_file_however_late_it_lands(spark, landing, warehouse):
    skipped_in_the_session_zone = datetime(2025, 3, 9, 2, 30)
    next_week = datetime(2025, 3, 16)
    for arrival in (
        skipped_in_the_session_zone,
        skipped_in_the_session_zone,
        next_week,
        skipped_in_the_session_zone,
    ):
        landing.add(
            "model_calls", [{"metadata": {"output": "spam"}}, {}], logged_at=arrival
        )
        health = monitors.stream_model_health(spark, landing.path, warehouse.root)
    assert collect_sorted_rows(
        health, "hour", "calls", "spam_calls", "unanswered_calls"
    ) == [
        (datetime(2025, 3, 9, 2), 6, 3, 3),
        (next_week, 2, 1, 1),
    ]


def test_stream_and_sync_announce_a_person_once_between_them(spark, landing, warehouse):
    # The address is made up for the test.
    landing.add_objects(
        "identity_user", [{"email": "ada@x.example"}, {"email": " ADA@x.example"}]
    )
    prospect_sync(spark, landing.path, warehouse.root)
    assert collect_sorted_rows(
        feeds.stream_new_prospects(spark, landing.path, warehouse.root)
    ) == [("ada@x.example", None, None)]
