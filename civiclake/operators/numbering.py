"""Global running totals without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.bounded import create_literal_df
from civiclake.scratch import checkpoint


def with_exclusive_prefix_sum(
    df: DataFrame, output_column: str, amount: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the sum of an integer ``amount`` over all preceding rows, sorted by ``order_by``.

    The rows are range-partitioned. Each partition's running total is computed independently and offset by the
    totals of the preceding partitions, so only one number per partition is collected.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    offsets, offset = [], 0
    for partition_id, total in sorted(
        partitioned_df.groupBy("range").agg(F.sum(amount)).collect()
    ):
        offsets.append((partition_id, offset))
        offset += total
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = partitioned_df.join(
        F.broadcast(
            create_literal_df(df.sparkSession, offsets, "range int, shift bigint")
        ),
        "range",
    )
    return joined_df.withColumn(
        output_column, F.col("shift") + F.sum(amount).over(running_window) - amount
    ).drop("range", "shift")
