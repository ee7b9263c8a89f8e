"""Size-checked helpers for collecting and broadcasting rows. All collects and broadcasts should go through these."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.errors import TooManyRowsError

MAX_METADATA_ROWS = 200_000
# Maximum columns per table. Databases and dashboard tools have much lower limits.
MAX_COLUMNS = 10_000
MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def collect_metadata(
    rows: DataFrame, what: str, max_rows: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect job metadata such as names or schemas. Raise instead of truncating if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise TooManyRowsError(f"more than {max_rows} {what}")
    return collected


def fetch_schemas(
    columns: DataFrame, table: Sequence[str]
) -> Iterator[tuple[tuple, list[Row] | None]]:
    """Yield column metadata grouped by the ``table`` keys, fetching one partition at a time.

    A table that exceeds ``MAX_COLUMNS`` gets None instead of rows, so it can fail without affecting the others.
    """
    column_metadata = F.struct(*[name for name in columns.columns if name not in table])
    marked_df = columns.withColumn(
        "fits", F.count("*").over(Window.partitionBy(*table)) <= MAX_COLUMNS
    )
    schemas = marked_df.groupBy(*table, "fits").agg(
        F.collect_list(F.when(F.col("fits"), column_metadata))
    )
    for *keys, within_limit, rows in schemas.toLocalIterator():
        yield tuple(keys), rows if within_limit else None


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a join side if its measured size is small; otherwise return it unchanged for a shuffle join.

    Use this for small subsets of large tables. Spark overestimates their size and would start
    shuffling the other side before runtime statistics are available.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def is_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for a join side is within the auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or results, that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, in a form that lets Catalyst prune joins and unions on it."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct).alias("row"))
        .select("row.*")
        .limit(0)
    )
