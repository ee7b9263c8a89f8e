"""Deliver queued messages and batches to an external service client."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import files
from civiclake.functions.dates import timestamp_literal
from civiclake.operators.bounded import collect_metadata
from civiclake.sinks.tables import Table, Warehouse
from civiclake.streaming.runner import run_stream


def deliver(queued_df: DataFrame, send: Callable[[str], None]) -> None:
    """Call ``send`` with every payload on the executors. A retried task resends its payloads.

    If there is a ``queued_at`` column, runs are delivered one at a time in chronological order,
    so that a stale value never overwrites a newer one.
    """
    run_dfs = [queued_df]
    if "queued_at" in queued_df.columns:
        timestamps = sorted(
            collect_metadata(
                queued_df.select("queued_at").distinct(), "undelivered runs"
            )
        )
        run_dfs = [
            queued_df.filter(F.col("queued_at") == timestamp_literal(timestamp))
            for (timestamp,) in timestamps
        ]
    for run_df in run_dfs:
        run_df.select("payload").foreach(lambda row: send(row.payload))


def deliver_new(
    warehouse: Warehouse,
    queue: Table,
    send: Callable[[str], None],
    every: str | None = None,
) -> None:
    """Deliver rows appended to an outbox or handover table since the last delivery, with at-least-once semantics."""
    stream_name = "delivery" + queue.path.removeprefix(warehouse.root).replace("/", "_")
    files.make_folder(warehouse.spark, queue.path)
    stream_df = warehouse.spark.readStream.schema(queue.schema).parquet(queue.path)
    run_stream(
        stream_df,
        lambda batch_df, _: deliver(batch_df, send),
        warehouse,
        stream_name,
        every,
    )
