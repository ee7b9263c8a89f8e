"""Range partitioning and sorting for partitions that are too large to sort in a single task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_partition_and_sort(
    df: DataFrame,
    order_by: Sequence[Column],
    tiebreaker: str,
    num_partitions: int,
    num_slices: int,
) -> DataFrame:
    """Range-partition rows into ``num_partitions`` sorted partitions. ``tiebreaker`` splits ties in ``order_by``.

    Rows take far more memory in a sort than on disk, so each partition is sorted as ``num_slices`` consecutive
    slices, one per task. The task that concatenates them only orders their compressed batches and decompresses
    one at a time.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        partition_id = TaskContext.get().partitionId()
        for position, batch in enumerate(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "position": [position],
                    "packed": [sink.getvalue().to_pybytes()],
                }
            )

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for batch in batches:
            for payload in batch["packed"]:
                yield from pa.ipc.open_stream(payload.as_py(), options=options)

    sorted_df = df.repartitionByRange(
        num_partitions * num_slices, *order_by, tiebreaker
    ).sortWithinPartitions(*order_by)
    if num_slices == 1:
        return sorted_df
    return (
        sorted_df.mapInArrow(
            compress_batches, "part bigint, position bigint, packed binary"
        )
        .repartitionById(num_partitions, F.expr(f"int(part DIV {num_slices})"))
        .sortWithinPartitions("part", "position")
        .mapInArrow(decompress_batches, df.schema)
    )
