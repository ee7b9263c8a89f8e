"""Call log storage: pre-created monthly partitions, plus a default partition for all other calls."""

import math
from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import files
from civiclake.functions.dates import month_start
from civiclake.operators.sorting import range_partition_and_sort
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Table, Warehouse
from civiclake.sources.landing import stream_source
from civiclake.sources.schemas import SCHEMAS
from civiclake.streaming.runner import run_stream

DEFAULT_PARTITION = "model_calls_default"
MONTHS_AHEAD = 3
MONTHS_KEPT = 6
FILE_BYTES = 128 << 20
# Target on-disk bytes per sort task. The data is about eight times larger in memory.
SORT_BYTES = 16 << 20

_NAME_FORMAT = "model_calls_%04d_%02d"
# Approximate size of an empty Parquet file with the call log schema.
_FOOTER_BYTES = 3000


def partition_name(month: date) -> str:
    return _NAME_FORMAT % (month.year, month.month)


def months_around(
    run_date: date, before: int = 0, after: int = MONTHS_AHEAD
) -> list[date]:
    """Return the start dates of the month of ``run_date`` and the given number of months before and after it."""
    return [month_start(run_date, offset) for offset in range(-before, after + 1)]


class CallLog:
    """The call log table, stored as ``model_calls/partition_name=<name>/batch=<n>``.

    A partition exists if its directory exists, even when empty. Each ingested batch has its own
    directories, so replaying a batch after an interruption is idempotent. Files are sorted by host and
    timestamp, so a query for one host can skip most of them. A compacted partition stores all
    batches up to ``n`` in the directory ``batch=<-n-1>``.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._table = self._partitioned("model_calls")
        self._moving = self._partitioned("model_calls_moving")

    def exists(self) -> bool:
        return DEFAULT_PARTITION in self.partitions()

    def partitions(self) -> list[str]:
        """Complete any interrupted move, then return the partition names."""
        self._table.recover()
        self._finish_move()
        return list(self._table.partitions())

    def read(self) -> DataFrame:
        """Read all calls, including the ``partition_name`` column."""
        return self._table.read().drop("batch")

    def calls_of(self, days: Iterable[date]) -> DataFrame:
        """Read all rows of the partitions that cover ``days``."""
        existing = self.partitions()
        names = {
            name if name in existing else DEFAULT_PARTITION
            for name in map(partition_name, days)
        }
        return self._table.read_folders(
            [path for name, path in self._table.partitions().items() if name in names]
        )

    def create(self, months: Iterable[date] = ()) -> None:
        """Create the log with the given monthly partitions if it does not already exist."""
        if not self.exists():
            self._make_partitions(
                self._table, [*map(partition_name, months), DEFAULT_PARTITION]
            )

    def ingest(
        self,
        source_dir: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> None:
        """Append newly landed files to the log exactly once."""

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            routed = batch.withColumns(
                {
                    "partition_name": assign_partition(self.partitions()),
                    "batch": F.lit(batch_id),
                }
            )
            # A batch replayed after an interruption may already have been compacted. Skip those partitions.
            compacted = [
                name
                for name, batch_ids in self._batches().items()
                if min(batch_ids, default=0) <= ~batch_id
            ]
            routed = routed.filter(~F.col("partition_name").isin(compacted))
            # Calls arrive roughly in time order, so each task writes to few partitions and no shuffle is needed.
            self._table.replace_partitions(routed, rebalance=False)

        calls = stream_source(self._spark, source_dir, "model_calls", files_per_batch)
        run_stream(
            calls, append_batch, self._warehouse, "call_ingest", trigger_interval
        )

    def prepare(self, months: Iterable[date]) -> None:
        """Add missing monthly partitions and move their calls out of the default partition.

        The default partition is first split into a staging table. Directories are renamed only after
        that write completes, so an interruption at any point cannot lose or duplicate rows.
        """
        missing = sorted(set(map(partition_name, months)) - set(self.partitions()))
        if not missing:
            return
        default_partition_calls = self._table.read_folders(
            [self._table.partitions()[DEFAULT_PARTITION]]
        )
        rerouted = default_partition_calls.withColumn(
            "partition_name", assign_partition(missing)
        )
        if rerouted.filter(F.col("partition_name") != DEFAULT_PARTITION).isEmpty():
            self._make_partitions(self._table, missing)
            return
        self._moving.write(rerouted)
        self._make_partitions(self._moving, [*missing, DEFAULT_PARTITION])
        self._warehouse.archive(self._table.partitions()[DEFAULT_PARTITION])
        self._finish_move()

    def expire(self, run_date: date, months_kept: int = MONTHS_KEPT) -> list[str]:
        """Archive monthly partitions that start before the retention cutoff and return their names."""
        if months_kept < 0:
            raise ValueError("months_kept cannot be negative")
        cutoff = month_start(run_date, -months_kept)
        expired = [name for name in self.partitions() if _starts_before(name, cutoff)]
        partition_paths = self._table.partitions()
        for name in expired:
            self._warehouse.archive(partition_paths[name])
        return expired

    def compact(self, file_bytes: int = FILE_BYTES) -> list[str]:
        """Compact partitions that have received new calls since their last compaction and return their names.

        Each output file is about ``file_bytes`` in size and covers a range of hosts, sorted by host and timestamp.
        """
        if file_bytes <= 0:
            raise ValueError("file_bytes must be positive")
        sort_order = F.asc_nulls_last("host"), F.asc_nulls_last("ts")
        sizes = self.file_sizes()
        partition_paths = self._table.partitions()

        def compact_partition(name: str, batch_ids: list[int]) -> None:
            latest_batch_id = max(max(batch_id, ~batch_id) for batch_id in batch_ids)
            stored_bytes = sum(max(size - _FOOTER_BYTES, 1) for size in sizes[name])
            num_files = math.ceil(stored_bytes / file_bytes)
            calls = self._table.read_folders([partition_paths[name]]).drop(
                *self._table.partition_by
            )
            sorted_calls = range_partition_and_sort(
                calls,
                sort_order,
                "call_id",
                num_files,
                math.ceil(stored_bytes / num_files / SORT_BYTES),
            )
            with self._table.swapping() as staging:
                Table(
                    self._spark,
                    f"{staging.path}/partition_name={name}/batch={~latest_batch_id}",
                ).write(sorted_calls)

        changed = {
            name: batch_ids
            for name, batch_ids in self._batches().items()
            if max(batch_ids, default=-1) >= 0
        }
        run_concurrently(
            self._spark,
            [partial(compact_partition, *partition) for partition in changed.items()],
        )
        return list(changed)

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the data file sizes in bytes for each partition."""
        self.partitions()
        return {
            name: files.list_data_file_sizes(self._spark, path)
            for name, path in self._table.partitions().items()
        }

    def _batches(self) -> dict[str, list[int]]:
        partition_paths = self._table.partitions().items()
        return {
            name: list(map(int, Table(self._spark, path).partitions()))
            for name, path in partition_paths
        }

    def _finish_move(self) -> None:
        """Promote staged partitions. The default partition moves last, as its absence marks an incomplete move."""
        if DEFAULT_PARTITION in self._table.partitions():
            return
        staged = self._moving.partitions()
        for name in sorted(staged, key=lambda name: name == DEFAULT_PARTITION):
            files.move(
                self._spark, staged[name], f"{self._table.path}/partition_name={name}"
            )

    def _partitioned(self, name: str) -> Table:
        schema = f"{SCHEMAS['model_calls']}, partition_name string, batch bigint"
        return self._warehouse.table(
            name, schema, ("partition_name", "batch"), sort_by=("host", "ts")
        )

    def _make_partitions(self, table: Table, names: Iterable[str]) -> None:
        for name in names:
            files.make_folder(self._spark, f"{table.path}/partition_name={name}")


def assign_partition(partitions: list[str]) -> Column:
    """Map each call to its monthly partition if present in ``partitions``, otherwise to the default partition."""
    months = [(name, _parse_partition_month(name)) for name in partitions]
    when_clauses = "".join(
        f"WHEN date '{month}' THEN '{name}' " for name, month in months if month
    )
    partition_expr = (
        f"CASE trunc(date(ts), 'month') {when_clauses} ELSE '{DEFAULT_PARTITION}' END"
    )
    return F.expr(partition_expr) if when_clauses else F.lit(DEFAULT_PARTITION)


def _parse_partition_month(partition: str) -> date | None:
    try:
        return datetime.strptime(partition, "model_calls_%Y_%m").date()
    except ValueError:
        return None


def _starts_before(partition: str, cutoff: date) -> bool:
    month = _parse_partition_month(partition)
    return month is not None and month < cutoff
