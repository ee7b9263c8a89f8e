"""Tests that rollups shuffle partial aggregates once and stay exact on edge cases and skewed data."""

from datetime import date, datetime
from pathlib import Path

from civiclake.operators.skew import ROWS_PER_SHARD
from civiclake.plans.tenants.duckdb_sql import STREAM_PARTICIPATION_COUNTS
from civiclake.plans.usage.daily import usage_backfill
from civiclake.plans.usage.duckdb_sql import STREAM_DAILY_USAGE
from civiclake.streaming.rollups import stream_daily_usage, stream_participation_counts
from tests.support import assert_matches_sql, recorded_shuffles, collect_sorted_rows

NOON = datetime(2025, 10, 1, 12)
NEXT_DAY = datetime(2025, 10, 2)


def test_usage_shuffles_latencies_once_per_batch(spark, landing, warehouse):
    for _ in range(2):
        calls = [
            {"ts": ts, "host": f"host{n % 3}", "latency_ms": n}
            for ts in (NOON, NEXT_DAY)
            for n in range(20)
        ]
        landing.add("model_calls", calls)
        with recorded_shuffles(spark) as shuffles:
            stream_daily_usage(spark, landing.path, warehouse.root)
        assert sum("latency_ms" in columns for columns in shuffles.values()) == 1


def test_initial_load_shuffles_once_and_splits_skewed_day_across_tasks(
    spark, landing, warehouse
):
    landing.add(
        "model_calls",
        [{"host": f"host{n % 500}", "latency_ms": n} for n in range(ROWS_PER_SHARD)],
        ts=NOON,
    )
    landing.add("model_calls", [{"host": f"host{n}"} for n in range(50)], ts=NEXT_DAY)
    with recorded_shuffles(spark) as shuffles:
        usage_df = stream_daily_usage(spark, landing.path, warehouse.root)
    assert len(shuffles) == 1
    partition_dirs = sorted(Path(warehouse.path("daily_usage")).glob("partition_day=*"))
    assert [
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    ] == [2, 1]
    assert_matches_sql(usage_df, STREAM_DAILY_USAGE, landing.path)


def test_usage_counts_nulls_and_duplicates_and_skips_empty_batches(
    spark, landing, warehouse
):
    # The malformed metadata is synthetic test data.
    edge_cases = [
        {"ts": NOON},
        {
            "ts": NOON,
            "host": "",
            "provider": "openai",
            "latency_ms": 7,
            "cost": 0.5,
            "metadata": {"output": "spam"},
        },
        {
            "ts": NEXT_DAY,
            "model": "small",
            "input_tokens": 3,
            "metadata": '{"output": "SPAM"',
        },
    ]
    for calls in ([{"ts": None}], edge_cases * 2, [], edge_cases[1:2]):
        landing.add("model_calls", calls, call_id=1)
        assert_matches_sql(
            stream_daily_usage(spark, landing.path, warehouse.root),
            STREAM_DAILY_USAGE,
            landing.path,
        )


def test_usage_is_exact_for_hot_and_regular_keys(spark, landing, warehouse):
    for hot_key_rows in (3 * ROWS_PER_SHARD, 5_000):
        landing.add(
            "model_calls",
            [{"latency_ms": n % (hot_key_rows // 50)} for n in range(hot_key_rows)],
            ts=NOON,
        )
        landing.add(
            "model_calls",
            [{"host": f"host{n % 5}", "latency_ms": n} for n in range(50)],
            ts=NOON,
        )
        assert_matches_sql(
            stream_daily_usage(spark, landing.path, warehouse.root),
            STREAM_DAILY_USAGE,
            landing.path,
        )


def test_stream_updates_table_created_by_backfill(spark, landing, warehouse):
    landing.add("model_calls", [{"latency_ms": 1}], ts=NOON)
    usage_backfill(
        spark,
        landing.path,
        warehouse.root,
        first_day=date(2025, 10, 1),
        last_day=date(2025, 10, 2),
    )
    landing.add("model_calls", [{"ts": NOON}, {"ts": NEXT_DAY}], latency_ms=2)
    assert_matches_sql(
        stream_daily_usage(spark, landing.path, warehouse.root),
        STREAM_DAILY_USAGE,
        landing.path,
    )


def test_participation_batch_shuffles_once_for_join_and_once_for_aggregation(
    spark, landing, warehouse
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    landing.add(
        "platform_records",
        [{"id": 1, "ps_title": "Parks"}],
        client="north",
        kind="component",
    )
    for _ in range(2):
        batch = [
            {"participation_date": ts, "user_id": user_id}
            for ts in (NOON, NEXT_DAY)
            for user_id in range(20)
        ]
        landing.add(
            "participations", batch, client="north", component_id=1, participation_id=1
        )
        with recorded_shuffles(spark) as shuffles:
            stream_participation_counts(session, landing.path, warehouse.root)
        assert sum("user_id" in columns for columns in shuffles.values()) == 2
        assert not any(
            {"participation_id", "row"} & set(columns) for columns in shuffles.values()
        )


def test_participation_handles_nulls_and_duplicate_ids_and_counts_distinct_users(
    spark, landing, warehouse
):
    titles = [(1, "Parks"), (2, "Parks"), (2, "Parks"), (3, None), (3, "Roads")]
    components = [
        {"id": component_id, "ps_title": title} for component_id, title in titles
    ]
    landing.add("platform_records", components, client="north", kind="component")
    edge_cases = [
        {"component_id": 1},
        {"component_id": 2},
        {"component_id": 3, "user_id": None, "participation_id": None},
        {"component_id": None},
        {"component_id": 1, "client": "south"},
        {"component_id": 1, "participation_date": None},
    ]
    for batch in ([], edge_cases * 2, edge_cases):
        landing.add(
            "participations",
            batch,
            client="north",
            participation_date=NOON,
            user_id=7,
            participation_id=1,
        )
        counts_df = stream_participation_counts(spark, landing.path, warehouse.root)
    assert collect_sorted_rows(counts_df.drop("client", "day")) == [
        (None, 0, 0),
        ("Parks", 9, 1),
        ("Roads", 0, 0),
    ]


def test_distinct_user_count_is_exact_for_hot_key_across_batches(
    spark, landing, warehouse
):
    components = [
        {"id": 1, "ps_title": "Parks"},
        {"id": 2, "ps_title": "Parks"},
        {"id": 3, "ps_title": "Roads"},
    ]
    landing.add("platform_records", components, client="north", kind="component")
    for first_user_id in (0, 5_000):
        hot_key_rows = [
            {"user_id": first_user_id + n % 10_000 if n % 3 else None}
            for n in range(3 * ROWS_PER_SHARD)
        ]
        batch = hot_key_rows + [
            {"component_id": 2 + n % 2, "user_id": n} for n in range(50)
        ]
        landing.add(
            "participations",
            batch,
            client="north",
            component_id=1,
            participation_date=NOON,
            participation_id=1,
        )
        counts_df = stream_participation_counts(spark, landing.path, warehouse.root)
        assert_matches_sql(counts_df, STREAM_PARTICIPATION_COUNTS, landing.path)
