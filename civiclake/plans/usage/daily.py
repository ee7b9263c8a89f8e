"""The daily usage table: calls, tokens, cost, latency and verdicts per day, host, content type and model."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions import variants
from civiclake.functions.dates import day_of, in_date_range
from civiclake.operators.percentiles import mark_percentile
from civiclake.operators.skew import find_hot_keys
from civiclake.sinks.tables import KeyedTable, Partitioning, Warehouse
from civiclake.sources.landing import read_source, verify_sources

# Defaults for null key columns. Applied before grouping, so null and default values fall in the same group.
KEY_DEFAULTS = {"host": "", "content_type": "", "provider": "openai", "model": ""}
USAGE_KEYS = ("day", *KEY_DEFAULTS)

_KEY_SCHEMA = (
    "day date, host string, content_type string, provider string, model string"
)
_SUM_SCHEMA = (
    "calls bigint, sum_input_tokens bigint, sum_output_tokens bigint, sum_cost double"
)
_VERDICT_SCHEMA = "spam_calls bigint, not_spam_calls bigint"
HISTOGRAM_SCHEMA = f"{_KEY_SCHEMA}, latency_ms int, {_SUM_SCHEMA}, {_VERDICT_SCHEMA}"
USAGE_SCHEMA = f"{_KEY_SCHEMA}, {_SUM_SCHEMA}, p95_latency_ms int, {_VERDICT_SCHEMA}"
_SUM_COLUMNS = (
    "calls",
    "sum_input_tokens",
    "sum_output_tokens",
    "sum_cost",
    "spam_calls",
    "not_spam_calls",
)


def verdict() -> Column:
    """Return the model output in uppercase. Only SPAM and NOT_SPAM count as valid verdicts."""
    return F.upper(variants.extract_member_text("metadata", "output"))


def to_histogram_rows(calls: DataFrame) -> DataFrame:
    """Convert each call with a non-null timestamp to a histogram row keyed by usage key and latency."""
    return (
        calls.filter("ts IS NOT NULL")
        .fillna(KEY_DEFAULTS)
        .withColumns({"day": day_of("ts"), "verdict": verdict()})
        .selectExpr(
            *USAGE_KEYS,
            "latency_ms",
            "1L AS calls",
            "bigint(input_tokens) AS sum_input_tokens",
            "bigint(output_tokens) AS sum_output_tokens",
            "cost AS sum_cost",
            "bigint(verdict <=> 'SPAM') AS spam_calls",
            "bigint(verdict <=> 'NOT_SPAM') AS not_spam_calls",
        )
    )


def merge_histogram(histogram: DataFrame, *apart: str) -> DataFrame:
    """Sum histogram rows by usage key, latency and any additional grouping columns in ``apart``."""
    keys = [*USAGE_KEYS, "latency_ms", *apart]
    return histogram.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS]
    )


def build_usage_histogram(calls: DataFrame) -> DataFrame:
    """Build a histogram of calls, pre-aggregating only the hot keys by latency to reduce skew.

    For other keys nearly every latency is unique, so pre-aggregating them would only add a shuffle.
    """
    histogram = to_histogram_rows(calls)
    if hot_keys := find_hot_keys(histogram, USAGE_KEYS):
        is_hot = F.expr(
            f"xxhash64({', '.join(USAGE_KEYS)}) IN ({', '.join(f'{key}L' for key in hot_keys)})"
        )
        return histogram.filter(~is_hot).unionByName(
            merge_histogram(histogram.filter(is_hot))
        )
    return histogram


def usage_from_histogram(histogram: DataFrame, clustered: bool = False) -> DataFrame:
    """Aggregate a histogram into daily usage rows, including the exact p95 latency."""
    return (
        mark_percentile(histogram, USAGE_KEYS, "latency_ms", "calls", 95, clustered)
        .groupBy(*USAGE_KEYS)
        .agg(
            F.expr("sum(calls) AS calls"),
            F.expr("coalesce(sum(sum_input_tokens), 0) AS sum_input_tokens"),
            F.expr("coalesce(sum(sum_output_tokens), 0) AS sum_output_tokens"),
            F.expr("coalesce(sum(sum_cost), 0) AS sum_cost"),
            F.expr(
                "min(latency_ms) FILTER (WHERE reaches_percentile) AS p95_latency_ms"
            ),
            F.expr("sum(spam_calls) AS spam_calls"),
            F.expr("sum(not_spam_calls) AS not_spam_calls"),
        )
    )


def usage_table(warehouse: Warehouse) -> KeyedTable:
    """Return the ``daily_usage`` table, partitioned by day so a run rewrites only the days it computes."""
    return warehouse.keyed_table(
        "daily_usage", USAGE_SCHEMA, USAGE_KEYS, Partitioning.by_day("day")
    )


def upsert_usage(
    warehouse: Warehouse, calls: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Recompute usage for a date range from ``calls``, upsert it and return the full usage table.

    Matching rows are overwritten rather than incremented, so this also corrects for late-arriving calls.
    """
    table = usage_table(warehouse)
    table.upsert(
        usage_from_histogram(
            build_usage_histogram(
                calls.filter(in_date_range("ts", first_day, last_day))
            )
        )
    )
    return table.read()


def usage_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = defaults.FIRST_USAGE_DAY,
    last_day: date = defaults.LAST_COMPLETE_DAY,
) -> DataFrame:
    """Backfill daily usage for a date range in a single pass over the landed calls."""
    verify_sources(spark, source_dir, "model_calls")
    calls = read_source(spark, source_dir, "model_calls")
    return upsert_usage(Warehouse(spark, output_dir), calls, first_day, last_day)
