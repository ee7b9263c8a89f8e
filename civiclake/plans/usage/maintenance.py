"""Maintenance jobs for the call log. Each job first ingests calls from the landing zone."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions.dates import truncate_to_month, month_start
from civiclake.operators.bounded import collect_metadata, create_literal_df
from civiclake.operators.columns import union_all
from civiclake.plans.usage.call_log import MONTHS_KEPT, CallLog, months_around
from civiclake.plans.usage.daily import upsert_usage
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, verify_sources


def usage_daily_maintenance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    late_days: int = 0,
) -> DataFrame:
    """Create monthly partitions, apply retention, upsert yesterday's usage and return the usage table.

    A new log gets a partition for every past month with calls, so that retention applies to them.
    Partitions are created before ingestion to avoid moving new calls afterwards. Every step is
    idempotent. The ``late_days`` days before yesterday are also recomputed to include late-arriving
    calls; use ``usage_lateness`` to size this lookback window.
    """
    if late_days < 0:
        raise ValueError("late_days cannot be negative")
    verify_sources(spark, source_dir, "model_calls")
    warehouse = Warehouse(spark, output_dir)
    call_log = CallLog(warehouse)
    if not call_log.exists():
        call_log.create(
            _collect_past_months(
                read_source(spark, source_dir, "model_calls"), run_date
            )
        )
    call_log.prepare(months_around(run_date))
    call_log.ingest(source_dir)
    call_log.expire(run_date)
    days = [run_date - timedelta(days=offset + 1) for offset in range(late_days + 1)]
    return upsert_usage(warehouse, call_log.calls_of(days), min(days), max(days))


def call_partition_routing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Move calls from the default partition to the current and next three months; return partition stats."""
    verify_sources(spark, source_dir, "model_calls")
    call_log = CallLog(Warehouse(spark, output_dir))
    call_log.create()
    call_log.ingest(source_dir)
    call_log.prepare(months_around(run_date))

    partitions_df = create_literal_df(
        spark, [(name,) for name in call_log.partitions()], "partition_name string"
    )
    return (
        union_all([call_log.read().withColumn("stored", F.lit(True)), partitions_df])
        .groupBy("partition_name")
        .agg(
            F.expr("count(stored) AS calls"),
            F.expr("count(DISTINCT host) AS hosts"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )


def call_retention(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    months_kept: int = MONTHS_KEPT,
    initial_months: int = 8,
) -> DataFrame:
    """Drop expired monthly partitions and return each partition's call count before and after.

    The default partition never expires. A new log starts ``initial_months`` before the current month.
    """
    verify_sources(spark, source_dir, "model_calls")
    call_log = CallLog(Warehouse(spark, output_dir))
    call_log.create(months_around(run_date, before=initial_months))
    call_log.ingest(source_dir)

    partitions = call_log.partitions()
    call_counts = dict(
        collect_metadata(
            call_log.read().groupBy("partition_name").count(), "partitions"
        )
    )
    dropped_partitions = call_log.expire(run_date, months_kept)
    before_df = create_literal_df(
        spark,
        [
            (name, name in dropped_partitions, call_counts.get(name, 0))
            for name in partitions
        ],
        "partition_name string, dropped boolean, calls_before bigint",
    )
    after_df = (
        call_log.read().groupBy("partition_name").agg(F.expr("count(*) AS calls_after"))
    )
    return before_df.join(after_df, "partition_name", "left").fillna(0, "calls_after")


def _collect_past_months(calls_df: DataFrame, run_date: date) -> list[date]:
    past_calls_df = calls_df.filter(
        F.col("ts") < F.lit(month_start(run_date)).cast("timestamp_ntz")
    )
    return [
        row[0]
        for row in collect_metadata(
            past_calls_df.select(truncate_to_month("ts")).distinct(), "months"
        )
    ]
