"""Platform entities shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import truncate_to_month
from civiclake.sources.landing import read_source


def read_non_spam_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read users not flagged as spam by a moderator, renaming ``id`` to ``user_id``."""
    users = read_source(spark, source_dir, "platform_users")
    return users.filter("spam IS NOT TRUE").withColumnRenamed("id", "user_id")


def read_platform_records(
    spark: SparkSession, source_dir: str, *kinds: str
) -> DataFrame:
    return read_source(spark, source_dir, "platform_records").filter(
        F.col("kind").isin(*kinds)
    )


def components(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Read the requested component columns, keyed by ``client`` and ``component_id``."""
    return read_platform_records(spark, source_dir, "component").selectExpr(
        "client", "id AS component_id", *columns
    )


def count_participations_per_user(participations: DataFrame) -> DataFrame:
    """Count participations per non-null user. Pre-aggregating avoids join skew from very active users."""
    return (
        participations.filter("user_id IS NOT NULL")
        .groupBy("client", "user_id")
        .agg(F.expr("count(participation_id) AS participations_count"))
    )


def read_authors(spark: SparkSession, source_dir: str, *kinds: str) -> DataFrame:
    """Read non-spam authors of the given record kinds, with their record count per kind in ``authored``."""
    author_counts = (
        read_platform_records(spark, source_dir, *kinds)
        .groupBy("client", "kind", F.expr("author_id AS user_id"))
        .agg(F.expr("count(*) AS authored"))
    )
    return author_counts.join(
        read_non_spam_users(spark, source_dir), ["client", "user_id"]
    )


def count_monthly_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count ``new_users`` per client and ``month``. The result is small enough for downstream window functions."""
    return (
        read_non_spam_users(spark, source_dir)
        .filter("created_at IS NOT NULL")
        .groupBy("client", truncate_to_month("created_at").alias("month"))
        .agg(F.expr("count(*) AS new_users"))
    )
