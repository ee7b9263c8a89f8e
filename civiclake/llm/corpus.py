"""Corpus table schemas and column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import quoted
from civiclake.llm.memory import limit_arrow_batch_size
from civiclake.session import apply_missing_settings

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    apply_missing_settings(spark)
    limit_arrow_batch_size(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def assign_fold(key_col: str, num_folds: int) -> Column:
    """Assign a deterministic holdout fold: CRC-32 of the key as a string, modulo ``num_folds``. Nulls get fold 0."""
    return F.crc32(to_utf8_bytes(F.col(key_col).cast("string"))) % num_folds


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names, appending underscores until none collides with a column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while existing_columns.intersection(names):
        names = tuple(f"{name}_" for name in names)
    return list(names)


def struct_excluding(df: DataFrame, excluded_col: str) -> Column:
    """Return a struct of all columns except ``excluded_col``."""
    return F.struct(
        *[F.col(quoted(column)) for column in df.columns if column != excluded_col]
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
