"""The nightly rebuild of the cross-tenant tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.operators.bounded import collect_metadata
from civiclake.operators.columns import union_all
from civiclake.plans.tenants import aggregates
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, verify_sources

SOURCES = (
    "tenants",
    "platform_users",
    "platform_records",
    "participations",
    "form_answers",
    "web_reports",
)

Query = Callable[..., DataFrame]

# The heavier ones come first, so that they start first.
CROSS_TENANT_TABLES: tuple[Query, ...] = (
    aggregates.aggregate_by_referrers,
    aggregates.aggregate_by_country_of_visit,
    aggregates.aggregate_by_form_answerers_status,
    aggregates.aggregate_by_participations,
    aggregates.aggregate_by_proposal_authoring_users,
    aggregates.aggregate_by_comment_authoring_users,
    aggregates.aggregate_by_participating_users,
    aggregates.aggregate_by_authoring_users,
    aggregates.aggregate_by_participation_date,
    aggregates.aggregate_by_users_growth,
    aggregates.aggregate_by_budgets,
    aggregates.aggregate_by_budgets_budgets,
    aggregates.aggregate_by_participatory_spaces,
    aggregates.aggregate_by_all_users,
    aggregates.aggregate_by_users,
    aggregates.aggregate_by_processes,
    aggregates.aggregate_by_components,
    aggregates.aggregate_by_initiatives,
)


def crossclient_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Rebuild the eighteen cross-tenant tables and count the rows each registered tenant has in them.

    Every table is replaced as a whole, so running again, also after a stop, gives the same tables.
    """
    verify_sources(spark, source_dir, *SOURCES)
    warehouse = Warehouse(spark, output_dir)
    tenants = read_source(spark, source_dir, "tenants").select("client")
    # As a list, not a join, the registry is pushed down into every scan.
    registered = F.col("client").isin(
        [row.client for row in collect_metadata(tenants, "registered tenants")]
    )

    def rebuild(query: Query) -> DataFrame:
        options = (
            {"run_date": run_date}
            if query is aggregates.aggregate_by_users_growth
            else {}
        )
        stored = warehouse.publish(
            query.__name__, query(spark, source_dir, **options).filter(registered)
        )
        return stored.selectExpr(
            f"'{query.__name__}' AS table_name", "client", "true AS stored"
        )

    stored_rows = run_concurrently(
        spark, [partial(rebuild, query) for query in CROSS_TENANT_TABLES]
    )
    names = ", ".join(f"'{query.__name__}'" for query in CROSS_TENANT_TABLES)
    expected = tenants.selectExpr(
        f"explode(array({names})) AS table_name", "client", "false AS stored"
    )
    return (
        union_all([*stored_rows, expected])
        .groupBy("table_name", "client")
        .agg(F.expr("count_if(stored) AS row_count"))
    )
