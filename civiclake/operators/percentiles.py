"""Exact percentiles from histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mark_percentile(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    percent: int,
    clustered: bool = False,
) -> DataFrame:
    """Add a ``reaches_percentile`` flag to a histogram of row counts per group and ``value_column``.

    The flag is true starting at rank ``ceil(n * percent / 100)`` among a group's ``n`` non-null values,
    so the percentile is ``min(value_column) FILTER (WHERE reaches_percentile)``. Aggregating that by ``keys``
    reuses this step's shuffle. Set ``clustered`` to skip the shuffle if the input is already partitioned by them.

    A value may span several rows, so only large groups need pre-aggregation. Ranks are compared as
    integers to avoid rounding errors.
    """
    # A leading hash lets the sort distinguish groups by one number instead of comparing strings.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(value_column)
    non_null_count = F.sum(F.when(F.isnotnull(value_column), F.col(count_column)))
    cumulative_count = non_null_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = non_null_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    partitioned_df = histogram if clustered else histogram.repartition(*keys)
    return partitioned_df.withColumn(
        "reaches_percentile", cumulative_count * 100 >= total_count * percent
    )
