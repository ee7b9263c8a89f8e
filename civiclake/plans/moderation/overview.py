"""Metrics for the moderation dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import truncate_to_month
from civiclake.operators.percentiles import mark_percentile
from civiclake.sources.landing import read_source


def moderation_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate spam metrics per tenant and sign-up month, including the median hours from sign-up to report."""
    group_keys = ["client", "month"]
    count_exprs = {
        "accounts": "count(*)",
        "unreviewed": "count_if(spam IS NULL)",
        "spam_accounts": "count_if(spam)",
        "spam_unblocked": "count_if(spam AND blocked IS NOT TRUE)",
    }
    delay_expr = "if(spam AND spam_reported_at >= created_at, (spam_reported_at - created_at) DIV interval 1 hour, null)"
    counts_by_delay = (
        read_source(spark, source_dir, "platform_users")
        .groupBy(
            "client",
            truncate_to_month("created_at").alias("month"),
            F.expr(f"{delay_expr} AS hours"),
        )
        .agg(
            *[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()],
            F.expr("sum(spam_probability) AS probability"),
            F.expr("count(spam_probability) AS scored"),
        )
    )
    return (
        mark_percentile(counts_by_delay, group_keys, "hours", "accounts", 50)
        .groupBy(*group_keys)
        .agg(
            *[F.expr(f"sum({name}) AS {name}") for name in count_exprs],
            F.expr(
                "try_divide(sum(probability), sum(scored)) AS mean_spam_probability"
            ),
            F.expr(
                "min(hours) FILTER (WHERE reaches_percentile) AS median_report_hours"
            ),
        )
    )
