"""JDBC sink that exports tables to a relational database for dashboard tools that cannot read Parquet."""

import json
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from civiclake.functions.text import quoted
from civiclake.sinks.tables import save_mode

MAX_CONNECTIONS = 8
INSERT_BATCH_SIZE = 10_000

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def read_properties(path: str | None) -> dict[str, str]:
    """Load connection properties from a JSON file, which keeps passwords out of CLI arguments and run history."""
    return {} if path is None else json.loads(Path(path).read_text())


def serialise_nested_columns(df: DataFrame) -> DataFrame:
    """Serialise array, map, struct and variant columns to JSON strings, which any database can store."""
    nested_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    return df.withColumns(
        {name: F.to_json(F.col(quoted(name))) for name in nested_cols}
    )


def write_to_database(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "replace",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write to a database table in ``fail``, ``append`` or ``replace`` mode, with a bounded number of connections.

    ``replace`` truncates the table instead of dropping it, preserving its grants, indexes and dependent
    dashboards. ``properties`` holds the credentials and may override any of Spark's JDBC options.
    """
    options = {
        "truncate": "true",
        "numPartitions": str(MAX_CONNECTIONS),
        "batchsize": str(INSERT_BATCH_SIZE),
    }
    serialise_nested_columns(df).write.jdbc(
        url, table, save_mode(mode), {**options, **(properties or {})}
    )
