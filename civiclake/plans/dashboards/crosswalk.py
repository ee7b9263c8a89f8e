"""Map table and field ids between two databases by matching on name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.operators.skew import salted_join
from civiclake.plans.dashboards.objects import read_schema_tables, read_tenant_databases
from civiclake.scratch import checkpoint


def deduplicate_tables_by_name(tables: DataFrame) -> DataFrame:
    """Keep the table with the highest id per database and table name, and count the ``candidates``."""
    return tables.groupBy("database_id", "table_name").agg(
        F.expr("max(table_id) AS new_table_id"),
        F.expr("max_by(fields, table_id) AS new_fields"),
        F.expr("count(*) AS candidates"),
    )


def table_crosswalk(
    spark: SparkSession,
    source_dir: str,
    *,
    schema: str = defaults.TARGET_SCHEMA,
    template_databases: Sequence[int] = defaults.TEMPLATE_DATABASES,
) -> DataFrame:
    """Map each template table to the table of the same name in each tenant's database."""
    return _match_tables(spark, source_dir, schema, template_databases).select(
        "client", "old_table_id", "table_name", "new_table_id", "candidates"
    )


def field_crosswalk(
    spark: SparkSession,
    source_dir: str,
    *,
    schema: str = defaults.TARGET_SCHEMA,
    template_databases: Sequence[int] = defaults.TEMPLATE_DATABASES,
) -> DataFrame:
    """Map each template field to the field of the same name, if any, in each tenant's matching table."""
    table_pairs = checkpoint(
        _match_tables(spark, source_dir, schema, template_databases)
    )
    new_fields = (
        table_pairs.selectExpr("new_table_id", "inline(new_fields) AS (id, field_name)")
        .groupBy("new_table_id", "field_name")
        .agg(F.expr("max(id) AS new_field_id"))
    )
    old_fields = table_pairs.selectExpr(
        "*", "inline(fields) AS (old_field_id, field_name)"
    )
    return salted_join(
        old_fields,
        new_fields,
        ["new_table_id", "field_name"],
        spread_by=["old_table_id"],
    ).select(
        "client",
        "old_table_id",
        "old_field_id",
        "field_name",
        "new_table_id",
        "new_field_id",
    )


def _match_tables(
    spark: SparkSession, source_dir: str, schema: str, template_databases: Sequence[int]
) -> DataFrame:
    tables = read_schema_tables(spark, source_dir, schema)
    templates = tables.filter(F.col("database_id").isin(*template_databases))
    targets = deduplicate_tables_by_name(tables).join(
        read_tenant_databases(spark, source_dir), "database_id"
    )
    return templates.selectExpr(
        "table_id AS old_table_id", "table_name", "fields"
    ).join(targets, "table_name")
