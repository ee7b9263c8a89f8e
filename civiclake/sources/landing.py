"""Readers for the landing zone, which holds one ``<name>.parquet`` file or directory per source."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from civiclake.errors import SourceSchemaError
from civiclake.functions import variants
from civiclake.operators.skew import spread
from civiclake.session import apply_missing_settings, run_concurrently
from civiclake.sources.schemas import ID_RANGE, SCHEMAS, SNAPSHOTS


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source with its declared schema, avoiding a schema inference job."""
    apply_missing_settings(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")
    return df.drop(ID_RANGE) if name in SNAPSHOTS else df


def file_stream_reader(
    spark: SparkSession, schema: str | StructType
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    apply_missing_settings(spark)
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_source(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landed source as a file stream."""
    reader = file_stream_reader(spark, SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # File streams reject a single-file path but accept a glob that matches it.
    return reader.parquet(f"{source_dir}/{{{name}.parquet}}")


def verify_sources(spark: SparkSession, source_dir: str, *names: str) -> None:
    """Raise ``SourceSchemaError`` if a declared source column is missing or has the wrong type.

    A missing column would silently read as null, so jobs validate their sources before writing.
    """
    run_concurrently(
        spark, [partial(_verify_source, spark, source_dir, name) for name in names]
    )


def parse_api_objects(api_objects_df: DataFrame, kind: str, schema: str) -> DataFrame:
    """Filter API objects by ``kind`` and parse each JSON body into ``doc``, which is null if parsing fails."""
    df = spread(api_objects_df.filter(F.col("kind") == kind), "seq")
    # Two-step form of ``parse_once``. Spark's size estimate ignores a column added by a generator but shrinks
    # when that column is dropped, so large tables would be broadcast. A non-outer explode would parse twice.
    return df.withColumn("doc", F.array(variants.parse("body", schema))).withColumn(
        "doc", F.explode_outer("doc")
    )


def _verify_source(spark: SparkSession, source_dir: str, name: str) -> None:
    actual_types = dict(spark.read.parquet(f"{source_dir}/{name}.parquet").dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SourceSchemaError(f"source {name}: " + "; ".join(mismatches))
