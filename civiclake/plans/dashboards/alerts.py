"""Resolve alert recipients for each tenant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions import variants
from civiclake.functions.text import match_key, null_to_empty
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import parse_api_objects, read_source, verify_sources


def resolve_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each tenant's alert emails with the matching dashboard ``user_id``, or null if unmatched.

    Users are filtered to the addresses in the tenant registry before any shuffle.
    """
    addresses = (
        read_source(spark, source_dir, "tenants")
        .selectExpr("client", "posexplode(alert_emails) AS (index, email)")
        .select(
            "client",
            F.expr("index + 1 AS position"),
            null_to_empty(match_key("email")).alias("email"),
        )
    )
    users = (
        parse_api_objects(
            read_source(spark, source_dir, "api_objects"),
            "bi_user",
            "struct<id: variant, email: string>",
        )
        .select(
            "seq",
            variants.as_integer(F.col("doc.id")).alias("user_id"),
            match_key("doc.email").alias("email"),
        )
        .filter("user_id IS NOT NULL AND email != ''")
        .join(addresses, "email", "left_semi")
        .groupBy("email")
        .agg(F.expr("max_by(user_id, seq) AS user_id"))
    )
    return addresses.join(users, "email", "left").select(
        "client", "position", "email", "user_id"
    )


def build_recipient_lists(resolved_addresses: DataFrame) -> DataFrame:
    """Collect distinct ``user_ids`` per tenant with recipients. List size is bounded by the tenant's address count."""
    return (
        resolved_addresses.filter("user_id IS NOT NULL")
        .groupBy("client")
        .agg(F.expr("sort_array(collect_set(user_id)) AS user_ids"))
    )


def alert_recipients(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve every tenant's alert addresses to dashboard users and write the recipient lists.

    Unmatched addresses are reported in ``unresolved_alert_addresses``. Tenants with no recipients cannot
    be alerted and are reported in ``failed_alert_tenants``.
    """
    verify_sources(spark, source_dir, "tenants", "api_objects")
    warehouse = Warehouse(spark, output_dir)
    has_recipients = F.expr("count(user_id) OVER (PARTITION BY client) > 0")
    resolved_addresses = checkpoint(
        resolve_addresses(spark, source_dir).withColumn("sendable", has_recipients)
    )
    tenants = read_source(spark, source_dir, "tenants").select("client", "alert_emails")
    tenants_without_recipients = tenants.join(
        resolved_addresses.filter("sendable"), "client", "left_anti"
    )
    run_concurrently(
        spark,
        [
            lambda: warehouse.publish(
                "alert_recipients", build_recipient_lists(resolved_addresses)
            ),
            lambda: warehouse.report(
                "unresolved_alert_addresses",
                resolved_addresses.filter("user_id IS NULL"),
            ),
            lambda: warehouse.report(
                "failed_alert_tenants", tenants_without_recipients
            ),
        ],
    )
    return resolved_addresses
