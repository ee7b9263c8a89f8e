"""Compaction of the call log into fewer, sorted files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.bounded import create_literal_df
from civiclake.plans.usage.call_log import FILE_BYTES, CallLog
from civiclake.sinks.tables import Warehouse


def call_log_compaction(
    spark: SparkSession, output_dir: str, *, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the small files left by call log appends and return statistics for each non-empty partition.

    Partitions that have not changed since their last compaction are not rewritten.
    """
    call_log = CallLog(Warehouse(spark, output_dir))
    sizes_before = call_log.file_sizes()
    call_log.compact(file_bytes)
    file_stats = [
        (name, len(sizes_before[name]), len(sizes), sum(sizes))
        for name, sizes in call_log.file_sizes().items()
    ]
    schema = "partition_name string, files_before bigint, files_after bigint, bytes_after bigint"
    call_stats = (
        call_log.read()
        .groupBy("partition_name")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count(DISTINCT host) AS hosts"),
            F.expr("count(DISTINCT date(logged_at)) AS logged_days"),
        )
    )
    return call_stats.join(
        create_literal_df(spark, file_stats, schema), "partition_name"
    )
