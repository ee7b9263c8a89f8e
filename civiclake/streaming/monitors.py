"""Streaming monitoring metrics, aggregated by arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.plans.usage.daily import KEY_DEFAULTS, verdict
from civiclake.sinks.tables import Partitioning, Warehouse
from civiclake.sources.landing import stream_source, verify_sources
from civiclake.streaming.rollups import Rollup
from civiclake.streaming.runner import run_stream

_HEALTH_KEYS = ["hour", "provider", "model"]
_HEALTH_SCHEMA = """
    hour timestamp_ntz, provider string, model string, calls bigint, spam_calls bigint, unanswered_calls bigint,
    max_latency_ms int
"""


def stream_model_health(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``hourly_model_health``, to detect spam spikes or models that stop returning verdicts.

    Calls are grouped by the UTC hour in which they were logged. A call is unanswered if its verdict is neither
    SPAM nor NOT_SPAM. Late-arriving files are always included, since every metric is a sum or a maximum.
    """
    verify_sources(spark, source_dir, "model_calls")
    warehouse = Warehouse(spark, output_dir)
    # One row per model and hour keeps monthly partitions small. Null timestamps get their own partition.
    by_month = Partitioning.by_month("coalesce(hour, timestamp_ntz '1970-01-01')")
    table = warehouse.keyed_table(
        "hourly_model_health", _HEALTH_SCHEMA, _HEALTH_KEYS, by_month
    )
    metrics_df = (
        stream_source(spark, source_dir, "model_calls", files_per_batch)
        .fillna(KEY_DEFAULTS)
        .withColumn("verdict", F.coalesce(verdict(), F.lit("")))
        .selectExpr(
            "date(logged_at)::timestamp_ntz + make_dt_interval(0, hour(logged_at)) AS hour",
            "provider",
            "model",
            "1L AS calls",
            "bigint(verdict = 'SPAM') AS spam_calls",
            "bigint(verdict NOT IN ('SPAM', 'NOT_SPAM')) AS unanswered_calls",
            "latency_ms AS max_latency_ms",
        )
    )
    rollup = Rollup(
        warehouse,
        "model_health",
        table,
        _HEALTH_SCHEMA,
        by_month,
        _aggregate_by_hour,
        _aggregate_by_hour,
    )
    run_stream(metrics_df, rollup, warehouse, "model_health", every)
    return table.read()


def _aggregate_by_hour(figures: DataFrame) -> DataFrame:
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("calls", "spam_calls", "unanswered_calls")
    ]
    return figures.groupBy(*_HEALTH_KEYS).agg(
        *sum_exprs, F.expr("max(max_latency_ms) AS max_latency_ms")
    )
