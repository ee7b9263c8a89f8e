"""Run a streaming query that writes to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from civiclake.sinks.tables import Warehouse


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
) -> None:
    """Pass each micro-batch to ``process_batch``, which must tolerate a replay of its last batch.

    By default the query processes all available data and stops. If ``every`` sets a trigger interval, such as
    ``"5 minutes"``, it runs until stopped. The checkpoint is stored with the output tables so they stay consistent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.section("_streams").path(name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
