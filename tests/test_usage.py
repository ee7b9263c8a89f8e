"""Tests for the call log, daily usage aggregation and cost metrics."""

import math
import random
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civiclake.operators.skew import ROWS_PER_SHARD
from civiclake.plans.usage import call_log, costs, duckdb_sql
from civiclake.plans.usage.call_log import CallLog
from civiclake.plans.usage.compaction import call_log_compaction
from civiclake.plans.usage.daily import (
    usage_backfill,
    usage_from_histogram,
    build_usage_histogram,
)
from civiclake.plans.usage.maintenance import (
    call_partition_routing,
    call_retention,
    usage_daily_maintenance,
)
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source
from tests.support import collect_sorted_rows, run_sql, stop_after

NOON = datetime(2025, 10, 14, 12)


def read_logged_calls(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        CallLog(warehouse).read().selectExpr("call_id", "substr(partition_name, 13)")
    )


def test_missing_keys_are_defaulted_before_grouping(spark, landing):
    calls = [
        {"host": None, "provider": None, "latency_ms": 5},
        {"host": "", "provider": "openai"},
        {"provider": ""},
    ]
    landing.add("model_calls", calls, ts=NOON)
    assert collect_sorted_rows(usage_backfill(spark, landing.path)) == [
        (NOON.date(), "", "", "", "", 1, 0, 0, 0.0, None, 0, 0),
        (NOON.date(), "", "", "openai", "", 2, 0, 0, 0.0, 5, 0, 0),
    ]


def test_spam_counts_use_only_top_level_output_of_valid_json(spark, landing):
    valid_metadata = [
        '{"output":"spam"}',
        '{ "x": 1, "output" : "Not_Spam" }',
        '{"output":"\\u0053PAM"}',
    ]
    # Synthetic values, intentionally misspelled or malformed.
    invalid_metadata = [
        '{"output":" SPAM"}',
        '{"x":{"output":"SPAM"}}',
        '{"output":"SPAM"',
        "{'output':'SPAM'}",
        '["SPAM"]',
        None,
    ]
    landing.add(
        "model_calls",
        [{"metadata": metadata} for metadata in valid_metadata + invalid_metadata],
        ts=NOON,
    )
    assert collect_sorted_rows(
        usage_backfill(spark, landing.path), "calls", "spam_calls", "not_spam_calls"
    ) == [(9, 2, 1)]


def test_backfill_overwrites_only_the_requested_day(spark, landing, warehouse):
    calls = [{"ts": datetime(2025, 10, 13)}, {"ts": NOON}]
    landing.add("model_calls", calls)
    usage_backfill(spark, landing.path, warehouse.root)
    landing.add("model_calls", calls)
    for _ in range(2):
        usage_df = usage_backfill(
            spark,
            landing.path,
            warehouse.root,
            first_day=NOON.date(),
            last_day=NOON.date(),
        )
        assert collect_sorted_rows(usage_df, "day", "calls") == [
            (date(2025, 10, 13), 1),
            (NOON.date(), 2),
        ]


def test_maintenance_rotates_partitions_at_month_boundary(spark, landing, warehouse):
    timestamps = [
        datetime(2025, 3, 31),
        datetime(2025, 4, 1),
        NOON,
        datetime(2026, 2, 1),
        None,
    ]
    landing.add(
        "model_calls",
        [{"call_id": call_id, "ts": ts} for call_id, ts in enumerate(timestamps)],
    )
    usage_daily_maintenance(spark, landing.path, warehouse.root)
    assert read_logged_calls(warehouse) == [
        (1, "2025_04"),
        (2, "2025_10"),
        (3, "default"),
        (4, "default"),
    ]

    landing.add(
        "model_calls",
        [
            {"call_id": 5, "ts": datetime(2025, 10, 31)},
            {"call_id": 6, "ts": datetime(2025, 1, 1)},
        ],
    )
    usage_df = usage_daily_maintenance(
        spark, landing.path, warehouse.root, run_date=date(2025, 11, 1)
    )
    assert read_logged_calls(warehouse) == [
        (2, "2025_10"),
        (3, "2026_02"),
        (4, "default"),
        (5, "2025_10"),
        (6, "default"),
    ]
    assert collect_sorted_rows(usage_df, "day", "calls") == [
        (NOON.date(), 1),
        (date(2025, 10, 31), 1),
    ]


def test_maintenance_recomputes_lookback_window_across_month_boundary(spark, landing):
    landing.add(
        "model_calls",
        [
            {"ts": datetime(2025, month, day)}
            for month, day in [(9, 29), (9, 30), (10, 1)]
        ],
    )
    usage_df = usage_daily_maintenance(
        spark, landing.path, run_date=date(2025, 10, 2), late_days=1
    )
    assert collect_sorted_rows(usage_df, "day") == [
        (date(2025, 9, 30),),
        (date(2025, 10, 1),),
    ]


def test_lateness_counts_days_and_clamps_negative_delays_to_zero(spark, landing):
    arrival_times = [
        datetime(2025, 9, 1),
        NOON,
        datetime(2025, 10, 15),
        datetime(2025, 10, 17),
    ]
    landing.add(
        "model_calls",
        [{"logged_at": logged_at} for logged_at in arrival_times],
        ts=NOON,
    )
    lateness_df = costs.usage_lateness(spark, landing.path)
    assert collect_sorted_rows(lateness_df, "days_late", "calls", "share_logged") == [
        (0, 2, 0.5),
        (1, 1, 0.75),
        (3, 1, 1.0),
    ]


def test_routing_empties_default_partition_and_is_idempotent(spark, landing, warehouse):
    landing.add("model_calls", [{"call_id": 1}, {"call_id": 1}], ts=NOON, metadata="{}")
    first_run_rows = collect_sorted_rows(
        call_partition_routing(spark, landing.path, warehouse.root)
    )
    files_before = set(Path(warehouse.path("model_calls")).rglob("*.parquet"))
    assert (
        collect_sorted_rows(call_partition_routing(spark, landing.path, warehouse.root))
        == first_run_rows
    )
    assert [row[1] for row in first_run_rows] == [2, 0, 0, 0, 0]
    assert set(Path(warehouse.path("model_calls")).rglob("*.parquet")) == files_before
    assert collect_sorted_rows(
        CallLog(warehouse).read().drop("partition_name")
    ) == collect_sorted_rows(spark.read.parquet(f"{landing.path}/model_calls.parquet"))


def test_retention_keeps_cutoff_month_and_default_partition(spark, landing, warehouse):
    timestamps = [
        datetime(2020, 1, 1),
        datetime(2025, 3, 31, 23, 59, 59),
        datetime(2025, 4, 1),
    ]
    landing.add(
        "model_calls",
        [{"call_id": call_id, "ts": ts} for call_id, ts in enumerate(timestamps)],
    )
    dropped_df = call_retention(spark, landing.path, warehouse.root).filter("dropped")
    assert collect_sorted_rows(dropped_df) == [
        ("model_calls_2025_02", True, 0, 0),
        ("model_calls_2025_03", True, 1, 0),
    ]
    assert (
        call_retention(spark, landing.path, warehouse.root).filter("dropped").isEmpty()
    )
    assert read_logged_calls(warehouse) == [(0, "default"), (2, "2025_04")]


def test_approx_latency_percentiles_have_rank_error_within_half_a_percent(
    spark, samples
):
    source_dir = str(samples / "sf0.1")
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(duckdb_sql.SORTED_LATENCIES, source_dir).to_pylist()
    )
    approx_rows = collect_sorted_rows(
        costs.approx_latency_percentiles(spark, source_dir)
    )
    for approx_row, (*group_key, latencies) in zip(
        approx_rows, exact_rows, strict=True
    ):
        count = len(latencies)
        assert list(approx_row[:4]) == [*group_key, count]
        for quantile, estimate in zip((0.5, 0.95, 0.99), approx_row[4:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_prices_match_least_squares_fit_when_solution_is_unique(spark, landing):
    rng = random.Random(1)
    token_counts = [(rng.randrange(5000), rng.randrange(50)) for _ in range(200)]
    noisy_calls = [
        ("noisy", x, y, (2 * x + 9 * y) / 1e6 + rng.gauss(0, 1e-5))
        for x, y in token_counts
    ]
    collinear_calls = [("proportional", 3 * n, 7 * n, 0.1) for n in (0, 1, 99_999_937)]
    edge_cases = [
        ("noisy", 1000, 10, None),
        ("noisy", None, 1, 5.0),
        ("unpriced", 1, 2, None),
        ("no input", 0, 4, 0.1),
    ]
    columns = ("model", "input_tokens", "output_tokens", "cost")
    landing.add(
        "model_calls",
        [
            dict(zip(columns, call, strict=True))
            for call in noisy_calls + collinear_calls + edge_cases
        ],
    )

    input_price, output_price = np.linalg.lstsq(
        np.array(token_counts) / 1e6, [call[3] for call in noisy_calls]
    )[0]
    fits_by_model = {
        row[1]: row[2:]
        for row in collect_sorted_rows(costs.call_cost_model(spark, landing.path))
    }
    assert fits_by_model.pop("noisy") == pytest.approx(
        (
            200,
            1,
            input_price,
            output_price,
            (1000 * input_price + 10 * output_price) / 1e6,
        )
    )
    assert {row[2:] for row in fits_by_model.values()} == {(None, None, None)}


@pytest.mark.parametrize(("calls", "shuffles"), [(100, 1), (4 * ROWS_PER_SHARD, 2)])
def test_only_skewed_groups_require_a_second_shuffle(
    spark, landing, capsys, calls, shuffles
):
    busy_host_calls = [{"host": "busy", "latency_ms": i % 100} for i in range(calls)]
    landing.add(
        "model_calls", [*busy_host_calls, {"host": "quiet", "latency_ms": 7}], ts=NOON
    )
    usage_df = usage_from_histogram(
        build_usage_histogram(read_source(spark, landing.path, "model_calls"))
    )
    usage_df.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert collect_sorted_rows(usage_df, "host", "calls", "p95_latency_ms") == [
        ("busy", calls, 94),
        ("quiet", 1, 7),
    ]


@pytest.mark.parametrize("changes", [1, 2, 99])
def test_compaction_keeps_each_call_exactly_once_after_interruption_and_replay(
    spark, landing, warehouse, changes
):
    log = CallLog(warehouse)
    log.create([date(2025, 10, 1)])
    for _ in range(2):
        landing.add(
            "model_calls",
            [{"host": host} for host in (None, "b", "B")],
            ts=NOON,
            logged_at=NOON,
        )
    log.ingest(landing.path, files_per_batch=1)
    with stop_after(changes):
        assert collect_sorted_rows(
            call_log_compaction(spark, warehouse.root).drop("bytes_after")
        ) == [("model_calls_2025_10", 6, 2, 1, 2, 1)]
    log.compact()
    (compacted_file,) = Path(warehouse.root).glob(
        "model_calls/partition_name=*/*/*.parquet"
    )
    assert pq.ParquetFile(compacted_file).read()["host"].to_pylist() == [
        "B",
        "B",
        "b",
        "b",
        None,
        None,
    ]

    # Delete the last batch's commit marker so that Spark replays the batch.
    for commit_marker in Path(warehouse.root).glob("_streams/*/commits/*1*"):
        commit_marker.unlink()
    landing.add("model_calls", [{"host": "undated"}])
    log.ingest(landing.path)
    assert (log.compact(), log.compact()) == (["model_calls_default"], [])
    assert compacted_file.exists() and log.read().count() == 7


def test_compaction_splits_large_file_sorts_across_tasks(
    spark, landing, warehouse, monkeypatch
):
    def sort_spy(df, *sort_columns):
        rows_per_task.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_sort(df, *sort_columns)

    rng = random.Random(0)
    calls = [
        {
            "call_id": call_id,
            "host": rng.choice([None, "", "B", "é", "busy", "busy", "busy"]),
            "ts": rng.choice(
                [None, NOON, NOON.replace(microsecond=rng.randrange(10**6))]
            ),
            "cost": rng.choice([None, rng.random()]),
        }
        for call_id in range(6000)
    ]
    landing.add("model_calls", [*calls, *calls[:50]], logged_at=NOON)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    log = CallLog(Warehouse(session, warehouse.root))
    log.create()
    log.ingest(landing.path)
    partition_bytes = sum(log.file_sizes()["model_calls_default"])

    rows_per_task = []
    dataframe_class = type(spark.range(0))
    original_sort = dataframe_class.sortWithinPartitions
    monkeypatch.setattr(dataframe_class, "sortWithinPartitions", sort_spy)
    monkeypatch.setattr(call_log, "SORT_BYTES", partition_bytes // 10, raising=False)
    log.compact(partition_bytes // 2)
    assert max(rows_per_task) < len(calls) / 4
    assert collect_sorted_rows(
        log.read().drop("partition_name")
    ) == collect_sorted_rows(read_source(spark, landing.path, "model_calls"))
    first_file, second_file = sorted(
        Path(warehouse.root).glob("model_calls/partition_name=*/*/*.parquet")
    )
    stored_calls = [
        call
        for path in (first_file, second_file)
        for call in pq.ParquetFile(path).read(["host", "ts"]).to_pylist()
    ]
    assert stored_calls == sorted(
        stored_calls,
        key=lambda call: [(value is None, value) for value in call.values()],
    )
