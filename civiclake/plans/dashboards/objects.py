"""Read the dashboard tool's objects from the landing zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions import variants
from civiclake.operators.keyed import get_latest_records
from civiclake.sources.landing import parse_api_objects, read_source


def read_latest_objects(
    spark: SparkSession, source_dir: str, kind: str, source: str = "api_objects"
) -> DataFrame:
    """Return the latest record for each object with a valid ``id``, including its parsed ``doc`` and any ``parent``."""
    objects = parse_api_objects(read_source(spark, source_dir, source), kind, "variant")
    objects_with_id = objects.withColumn(
        "id", get_integer_at_path(F.col("doc"), "$.id")
    ).drop("kind", "table_id", "fetched_at", "body")
    return get_latest_records(objects_with_id.filter("id IS NOT NULL"), ["id"]).drop(
        "seq"
    )


def get_integer_at_path(doc: Column, path: str) -> Column:
    return variants.as_integer(variants.get_path(doc, path))


def read_tenant_databases(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "tenants").select("client", "database_id")


def read_schema_tables(
    spark: SparkSession, source_dir: str, schema: str, source: str = "api_objects"
) -> DataFrame:
    """Return the tables in ``schema`` across all databases, excluding those with a null name."""
    if not schema or not schema.strip():
        raise ValueError("the target schema must be named")
    return (
        read_tables(spark, source_dir, source)
        .filter(F.col("schema") == schema)
        .filter("table_name IS NOT NULL")
    )


def read_tables(
    spark: SparkSession, source_dir: str, source: str = "api_objects"
) -> DataFrame:
    """Return ``table_id``, ``database_id``, ``schema``, ``table_name`` and ``fields`` for every table."""
    doc = F.col("doc")
    fields = F.transform(
        variants.get_path(doc, "$.fields", "array<struct<id: variant, name: string>>"),
        lambda field: F.struct(
            variants.as_integer(field["id"]).alias("id"), field["name"].alias("name")
        ),
    )
    return read_latest_objects(spark, source_dir, "bi_table", source).select(
        F.expr("id AS table_id"),
        get_integer_at_path(doc, "$.db_id").alias("database_id"),
        variants.get_path(doc, "$.schema", "string").alias("schema"),
        variants.get_path(doc, "$.name", "string").alias("table_name"),
        fields.alias("fields"),
    )
