"""Outbox pattern for external services: jobs enqueue JSON messages in tables for later delivery."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.errors import DeliveryError
from civiclake.functions.variants import json_object
from civiclake.operators.numbering import with_exclusive_prefix_sum
from civiclake.scratch import checkpoint
from civiclake.sinks.tables import Warehouse

BATCH_SIZE = 200
BATCHES_PER_SHARD = 50

# Takes a message dict with ``message_id``, ``subject``, ``payload`` and ``position``; raises if delivery fails.
Sender = Callable[[dict], None]

_SUBJECT_ORDER = "transform(subject, part -> struct(part IS NULL, part))"


class Outbox:
    """A message queue for one topic. Messages are deduplicated by id, so enqueueing is idempotent across reruns."""

    def __init__(self, warehouse: Warehouse, topic: str):
        self.table = warehouse.section("outbox").table(
            topic, "message_id string, subject array<string>, payload string"
        )
        self._topic = topic
        self._delivered = warehouse.section("delivered").table(
            topic, "message_id string"
        )

    def post(
        self,
        df: DataFrame,
        subject_cols: Sequence[str],
        payload: Column,
        extra_keys: Sequence[str] = (),
    ) -> None:
        """Enqueue one message per new combination of ``subject_cols`` and ``extra_keys``, in subject order."""
        messages_df = df.select(
            F.sha2(json_object(*subject_cols, *extra_keys), 256).alias("message_id"),
            F.array(*[F.col(name).cast("string") for name in subject_cols]).alias(
                "subject"
            ),
            payload.alias("payload"),
        ).dropDuplicates(["message_id"])
        new_messages_df = messages_df.join(self.read(), "message_id", "left_anti")
        self.table.write(
            new_messages_df.sortWithinPartitions(F.expr(_SUBJECT_ORDER)), "append"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def pending(self) -> DataFrame:
        """Return undelivered messages with their 1-based ``position`` among all messages by subject, nulls last."""
        messages_df = self.read().withColumn("order", F.expr(_SUBJECT_ORDER))
        ranked_df = with_exclusive_prefix_sum(
            messages_df, "position", F.lit(1), ["order", "message_id"]
        ).drop("order")
        pending_df = ranked_df.join(self._delivered.read(), "message_id", "left_anti")
        return pending_df.withColumn("position", F.col("position") + 1)

    def drain(self, send: Sender) -> int:
        """Call ``send`` on the executors for every pending message and return the number delivered.

        Delivered messages are recorded and never resent. Failed messages stay pending, do not block others, and
        cause a ``DeliveryError`` at the end. Delivery is at-least-once: an interruption or executor loss can resend
        messages that were delivered but not yet recorded, so receivers should deduplicate by message id.
        """

        def try_send(message: dict) -> str | None:
            try:
                send(message)
            except Exception as error:
                return repr(error)
            return None

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                errors = pa.array(map(try_send, batch.to_pylist()), pa.string())
                yield pa.record_batch(
                    {"message_id": batch["message_id"], "refusal": errors}
                )

        sorted_df = self.pending().sortWithinPartitions("position")
        results_df = checkpoint(
            sorted_df.mapInArrow(send_partition, "message_id string, refusal string")
        )
        self._delivered.write(
            results_df.filter("refusal IS NULL").drop("refusal"), "append"
        )
        total, failed, sample_error = results_df.select(
            F.count("*"), F.count("refusal"), F.min("refusal")
        ).first()
        if failed:
            raise DeliveryError(
                f"{failed} of {total} messages of outbox {self._topic} were refused: {sample_error}"
            )
        return total


def batch_rows(
    df: DataFrame, keys: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch rows into JSON arrays of at most ``batch_size``, returning a ``records`` count and ``payload`` for each.

    ``df`` must be checkpointed and unique on ``keys``. Rows are counted, then numbered within hash shards of about
    fifty batches. This avoids a global sort, fills nearly every batch, and is deterministic across task retries.
    """
    num_shards = df.count() // (batch_size * BATCHES_PER_SHARD) + 1
    return (
        df.select(
            F.pmod(F.xxhash64(*keys), F.lit(num_shards)).alias("shard"),
            json_object("*").alias("record"),
        )
        .withColumn(
            "batch",
            F.expr(
                f"(row_number() OVER (PARTITION BY shard ORDER BY record) - 1) DIV {batch_size}"
            ),
        )
        .groupBy("shard", "batch")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(
                "'[' || array_join(sort_array(collect_list(record)), ',') || ']' AS payload"
            ),
        )
        .select("records", "payload")
    )
