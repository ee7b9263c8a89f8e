"""Schema alignment for DataFrames with different columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.functions.text import quoted


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) <= 1:
        return dfs[0].select("*")
    # A balanced union tree avoids quadratic analysis time with hundreds of DataFrames.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def conform_to_schema(
    df: DataFrame, schema: str, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, matching by name regardless of case and order.

    If names differ only in case, the lowercase one is used. A missing column gets its default, or
    null. In Spark's default ANSI mode, an invalid cast fails the job.
    """
    columns_by_name = {name.lower(): F.col(quoted(name)) for name in sorted(df.columns)}
    return df.select(
        *[
            columns_by_name.get(
                field.name.lower(), F.lit((defaults or {}).get(field.name))
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )
