"""Cost estimation, cost attribution and latency metrics for model calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import day_of, truncate_to_month
from civiclake.plans.usage.daily import KEY_DEFAULTS
from civiclake.sources.landing import read_source

# The relative rank error of an approximate percentile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 2_000
TOKENS_PER_PRICING_UNIT = 1_000_000


def usage_by_namespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly calls and cost per cluster namespace, attributing each host to its latest namespace.

    Both sides are pre-aggregated by host to avoid join skew from busy or frequently polled hosts.
    """
    host_namespaces = (
        read_source(spark, source_dir, "deployments")
        .filter("spec.host != ''")
        .groupBy(F.expr("spec.host AS host"))
        .agg(F.expr("max_by(metadata.namespace, struct(polled_at, seq)) AS namespace"))
    )
    return (
        read_source(spark, source_dir, "model_calls")
        .filter("ts IS NOT NULL")
        .groupBy(truncate_to_month("ts").alias("month"), "host")
        .agg(F.expr("count(*) AS calls"), F.expr("sum(cost) AS cost"))
        .join(host_namespaces, "host", "left")
        .groupBy("month", "namespace")
        .agg(
            F.expr("sum(calls) AS calls"),
            F.expr("count(host) AS hosts"),
            F.expr("coalesce(sum(cost), 0) AS sum_cost"),
        )
    )


def usage_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly calls and cost by the number of days between the call date and the log date.

    ``share_logged`` is the cumulative share of the month's calls logged within that delay, which helps size
    the daily job's lookback window. Negative delays caused by clock skew are clamped to zero.
    """
    cumulative_calls = "sum(calls) OVER (PARTITION BY month ORDER BY days_late)"
    days_late = F.greatest(F.datediff(day_of("logged_at"), day_of("ts")), F.lit(0))
    return (
        read_source(spark, source_dir, "model_calls")
        .filter("ts IS NOT NULL")
        .groupBy(truncate_to_month("ts").alias("month"), days_late.alias("days_late"))
        .agg(F.expr("count(*) AS calls"), F.expr("coalesce(sum(cost), 0) AS sum_cost"))
        .withColumn(
            "share_logged",
            F.expr(f"{cumulative_calls} / sum(calls) OVER (PARTITION BY month)"),
        )
    )


def approx_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly latency percentiles per provider and model using mergeable quantile sketches."""
    return (
        read_source(spark, source_dir, "model_calls")
        .filter("ts IS NOT NULL AND latency_ms IS NOT NULL")
        .fillna(KEY_DEFAULTS)
        .groupBy(truncate_to_month("ts").alias("month"), "provider", "model")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr(
                f"approx_percentile(double(latency_ms), array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY}) AS p"
            ),
        )
        .selectExpr(
            "*",
            "p[0] AS p50_latency_ms",
            "p[1] AS p95_latency_ms",
            "p[2] AS p99_latency_ms",
        )
        .drop("p")
    )


def call_cost_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit each model's prices per million tokens from priced calls and estimate the cost of unpriced calls.

    The least-squares fit of ``cost = a * x + b * y`` needs only five sums per model, so one aggregation
    fits all models. Prices are null when input and output token counts are collinear, i.e. their
    ratio is constant. Collinearity is checked on the ratios directly, because floating-point
    rounding can leave the determinant slightly nonzero.
    """
    priced_filter = "FILTER (WHERE cost IS NOT NULL)"
    unpriced_filter = "FILTER (WHERE cost IS NULL)"
    products = {
        "xx": "x * x",
        "xy": "x * y",
        "yy": "y * y",
        "xc": "x * cost",
        "yc": "y * cost",
    }
    return (
        read_source(spark, source_dir, "model_calls")
        .filter("input_tokens IS NOT NULL AND output_tokens IS NOT NULL")
        .fillna(KEY_DEFAULTS)
        .selectExpr(
            "provider",
            "model",
            "cost",
            "double(input_tokens) AS x",
            "double(output_tokens) AS y",
        )
        .selectExpr(
            "*",
            "CASE WHEN x != 0 THEN y / x WHEN y != 0 THEN double('infinity') END AS ratio",
        )
        .groupBy("provider", "model")
        .agg(
            F.expr("count(cost) AS priced_calls"),
            F.expr("count_if(cost IS NULL) AS unpriced_calls"),
            F.expr(
                f"min(ratio) {priced_filter} < max(ratio) {priced_filter} AS separable"
            ),
            F.expr(f"coalesce(sum(x) {unpriced_filter}, 0) AS unpriced_x"),
            F.expr(f"coalesce(sum(y) {unpriced_filter}, 0) AS unpriced_y"),
            *[
                F.expr(f"sum({product}) {priced_filter} AS {name}")
                for name, product in products.items()
            ],
        )
        .selectExpr("*", "if(separable, xx * yy - xy * xy, null) AS determinant")
        .selectExpr(
            "*",
            "try_divide(xc * yy - yc * xy, determinant) AS a",
            "try_divide(yc * xx - xc * xy, determinant) AS b",
        )
        .selectExpr(
            "provider",
            "model",
            "priced_calls",
            "unpriced_calls",
            f"a * {TOKENS_PER_PRICING_UNIT} AS input_price",
            f"b * {TOKENS_PER_PRICING_UNIT} AS output_price",
            "a * unpriced_x + b * unpriced_y AS missing_cost",
        )
    )
