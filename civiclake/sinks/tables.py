"""Output tables: Parquet directories with Hive-style ``column=value`` partitioning, written by Spark's native writer.

Each table supports a single writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake import files
from civiclake.errors import TableExistsError
from civiclake.operators.bounded import collect_metadata, create_empty_df
from civiclake.operators.keyed import upsert, anti_join
from civiclake.scratch import checkpoint, new_scratch_path, scratch_folder

log = logging.getLogger(__name__)

SAVE_MODES = {"fail": "errorifexists", "append": "append", "replace": "overwrite"}

# Small writes that span many partitions are repartitioned by the partition column. Rebalancing would coalesce
# them into one or two tasks, which would then write hundreds of files sequentially.
SMALL_WRITE_ROW_THRESHOLD = 1_000_000
PARTITION_COUNT_THRESHOLD = 16

PartitionValue = date | int | str


def save_mode(mode: str) -> str:
    """Map a write mode to the corresponding Spark save mode."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}")
    return SAVE_MODES[mode]


@dataclass(frozen=True)
class Table:
    """A Parquet table. If ``schema`` is set, reads return an empty DataFrame until the first write."""

    spark: SparkSession
    path: str
    schema: str | StructType | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_folders(self, partition_paths: Sequence[str]) -> DataFrame:
        """Read partition directories directly, avoiding the full listing a filter would need. Requires a schema."""
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def write(self, df: DataFrame, mode: str = "replace") -> None:
        """Write ``df`` to the table. Mode ``fail`` raises ``TableExistsError`` if the table exists, even if empty."""
        try:
            self._save(df, save_mode(mode), "static")
        except AnalysisException as error:
            if error.getCondition() == "PATH_ALREADY_EXISTS":
                raise TableExistsError(self.path) from error
            raise

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark commits only after all tasks succeed, so ``df`` may read from this table and a failed
        job leaves it unchanged. Rebalancing writes one file per small partition and splits skewed
        partitions across tasks; disable it for input that is already clustered.
        """
        self._save(
            df.hint("rebalance", *self.partition_by) if rebalance else df,
            "overwrite",
            "dynamic",
        )

    def partitions(self) -> dict[str, str]:
        """Map each value of the first partition column to its directory."""
        names = files.list_names(self.spark, self.path)
        return {
            unquote(name.partition("=")[2]): f"{self.path}/{name}" for name in names
        }

    @contextmanager
    def swapping(self) -> Iterator["Table"]:
        """Yield an empty staging table and swap its partitions into this table on successful exit.

        Partitions are written once and committed by rename; the replaced ones move to ``_archive``. Spark's
        native overwrite deletes first, so a crash mid-commit would lose data that a rerun cannot restore.
        """
        with scratch_folder(
            self.spark, f"{self.path}/_pending", keep_on_failure=True
        ) as staging_dir:
            yield replace(self, path=staging_dir)
            files.make_folder(self.spark, f"{staging_dir}/_complete")
            self._publish(staging_dir)

    def recover(self) -> None:
        """Recover from an interrupted partition swap. Writers must call this before reading the table."""
        for name in files.list_names(self.spark, f"{self.path}/_pending"):
            staging_dir = f"{self.path}/_pending/{name}"
            if files.exists(self.spark, f"{staging_dir}/_complete"):
                self._publish(staging_dir)
            files.move(self.spark, staging_dir, f"{self.path}/_archive/{name}")

    def _publish(self, staging_dir: str) -> None:
        existing = set(files.list_names(self.spark, self.path))
        archive_dir = f"{self.path}/_archive/{uuid.uuid4().hex}"
        for name in files.list_names(self.spark, staging_dir):
            if name in existing:
                files.move(self.spark, f"{self.path}/{name}", f"{archive_dir}/{name}")
            files.move(self.spark, f"{staging_dir}/{name}", f"{self.path}/{name}")

    def _save(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(
            self.path, mode=mode, partitionBy=list(self.partition_by) or None
        )
        log.info("wrote %s", self.path)


@dataclass(frozen=True)
class Partitioning:
    """The partition column of a keyed table: a non-null date, integer or path-safe string derived from the key."""

    name: str
    data_type: str
    expression: str

    def parse(self, raw_value: str) -> PartitionValue:
        return {"date": date.fromisoformat, "string": str}.get(self.data_type, int)(
            raw_value
        )

    @classmethod
    def by_day(cls, column: str) -> "Partitioning":
        return cls("partition_day", "date", f"date({column})")

    @classmethod
    def by_month(cls, column: str) -> "Partitioning":
        return cls("partition_month", "date", f"trunc(date({column}), 'month')")

    @classmethod
    def by_hash(cls, columns: Sequence[str], buckets: int) -> "Partitioning":
        return cls("bucket", "int", f"pmod(hash({', '.join(columns)}), {buckets})")


class KeyedTable:
    """A table that supports upserts and deletes by key, rewriting only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning,
    ):
        self.keys = tuple(keys)
        self._spark = spark
        self._partitioning = partitioning
        table_schema = f"{schema}, {partitioning.name} {partitioning.data_type}"
        self._table = Table(
            spark, path, table_schema, [partitioning.name], sort_by=self.keys[:1]
        )

    def is_new(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self._table.partitions()

    def read(
        self, partition_filter: Callable[[PartitionValue], bool] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the partitions whose value satisfies ``partition_filter``.

        Files are sorted by the first key column, so filtering on it skips most row groups.
        """
        df = (
            self._table.read()
            if partition_filter is None
            else self._read_partitions(partition_filter)
        )
        return df.drop(self._partitioning.name)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that the rows of ``df`` map to."""
        return self.read(self._partitions_of(df).__contains__)

    def upsert(
        self,
        updates_df: DataFrame,
        changed_keys: DataFrame | None = None,
        clustered: bool = False,
    ) -> set[PartitionValue]:
        """Upsert ``updates_df`` by key and return the partition values written.

        This is idempotent. The keys are evaluated before the write, so ``updates_df`` is checkpointed
        unless ``changed_keys`` provides the same keys cheaply. Set ``clustered`` to skip the shuffle
        when the input is already clustered by partition.
        """
        self.recover()
        updates_df = updates_df.withColumn(
            self._partitioning.name, F.expr(self._partitioning.expression)
        )
        if clustered and self.is_new():
            self._table.replace_partitions(updates_df, rebalance=False)
            return set(map(self._partitioning.parse, self._table.partitions()))
        if changed_keys is None:
            updates_df = changed_keys = checkpoint(updates_df)
        affected = self._partitions_of(changed_keys)
        if not affected.isdisjoint(
            map(self._partitioning.parse, self._table.partitions())
        ):
            target_df = self._read_partitions(lambda value: value in affected)
            merged_df = upsert(target_df, updates_df, self.keys, changed_keys)
            self._rewrite(
                (
                    merged_df
                    if clustered
                    else self._cluster(merged_df, affected, target_df, changed_keys)
                ),
                affected,
            )
        elif affected:
            clustered_df = (
                updates_df
                if clustered
                else self._cluster(updates_df, affected, changed_keys)
            )
            self._table.replace_partitions(clustered_df, rebalance=False)
        return affected

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> DataFrame:
        """Apply ``merge_fn`` to the partitions that ``df`` maps to, overwrite them and return the result.

        ``df`` must be checkpointed. Set ``clustered`` to skip the shuffle if the result is clustered by partition.
        """
        self.recover()
        affected = self._partitions_of(df)
        if affected:
            target_df = self.read(affected.__contains__)
            merged_df = merge_fn(target_df).withColumn(
                self._partitioning.name, F.expr(self._partitioning.expression)
            )
            self._rewrite(
                (
                    merged_df
                    if clustered
                    else self._cluster(merged_df, affected, target_df, df)
                ),
                affected,
            )
        return self.read(affected.__contains__)

    def remove(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys`` by rewriting the affected partitions."""
        self.recover()
        keys = checkpoint(keys)
        if affected := self._partitions_of(keys):
            target_df = self._read_partitions(lambda value: value in affected)
            self._rewrite(
                self._cluster(
                    anti_join(target_df, keys, self.keys), affected, target_df
                ),
                affected,
            )

    def recover(self) -> None:
        """Recover from an interrupted rewrite. Writers must call this before reading the table."""
        self._table.recover()

    def _cluster(
        self, df: DataFrame, partitions: set[PartitionValue], *sources: DataFrame
    ) -> DataFrame:
        """Cluster ``df`` by partition. Counting its materialised ``sources`` gives a cheap row count estimate."""
        if (
            len(partitions) > PARTITION_COUNT_THRESHOLD
            and sum(source.count() for source in sources) <= SMALL_WRITE_ROW_THRESHOLD
        ):
            return df.repartition(
                self._spark.sparkContext.defaultParallelism, self._partitioning.name
            )
        return df.hint("rebalance", self._partitioning.name)

    def _rewrite(self, df: DataFrame, partitions: set[PartitionValue]) -> None:
        with self._table.swapping() as staging_table:
            staging_table.write(df, "append")
            # Replace partitions that have no remaining rows with empty directories.
            for value in partitions - set(
                map(self._partitioning.parse, staging_table.partitions())
            ):
                files.make_folder(
                    self._spark,
                    f"{staging_table.path}/{self._partitioning.name}={value}",
                )

    def _read_partitions(
        self, predicate: Callable[[PartitionValue], bool]
    ) -> DataFrame:
        partitions = self._table.partitions().items()
        return self._table.read_folders(
            [
                path
                for value, path in partitions
                if predicate(self._partitioning.parse(value))
            ]
        )

    def _partitions_of(self, df: DataFrame) -> set[PartitionValue]:
        partition_values_df = df.selectExpr(self._partitioning.expression).distinct()
        return {
            value for (value,) in collect_metadata(partition_values_df, "partitions")
        }


class Warehouse:
    """A directory of tables. ``root`` defaults to a new scratch directory, which is useful for trial runs."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        if root == "":
            raise ValueError("the output location is empty")
        self.spark = spark
        self.root = new_scratch_path(spark) if root is None else str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return a table or section path. Names may come from data, so they are escaped to prevent path traversal."""
        if not name.strip("."):
            raise ValueError(f"{name!r} cannot name a table")
        escaped_name = re.sub(r"^\.", "%2E", quote(name, safe="="))
        return f"{self.root}/{escaped_name}"

    def section(self, name: str) -> "Warehouse":
        return Warehouse(self.spark, self.path(name))

    def names(self) -> list[str]:
        return [unquote(name) for name in files.list_names(self.spark, self.root)]

    def table(
        self,
        name: str,
        schema: str | StructType | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by, sort_by)

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], partitioning: Partitioning
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys, partitioning)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, df.schema)
        table.write(df)
        return table.read()

    def report(self, name: str, findings_df: DataFrame) -> DataFrame:
        """Publish rows that need manual review and log a warning if there are any."""
        published_df = self.publish(name, findings_df)
        if not published_df.isEmpty():
            log.warning("%s: see %s", name.replace("_", " "), self.path(name))
        return published_df

    def archive(self, path: str) -> None:
        """Soft-delete a table, partition or file by moving it under ``_archive``."""
        relative_path = path.removeprefix(f"{self.root}/")
        if relative_path == path:
            raise ValueError(f"{path} is not part of {self.root}")
        archive_path = f"{self.root}/_archive/{uuid.uuid4().hex}/{relative_path}"
        files.move(self.spark, path, archive_path)
        log.info("archived %s as %s", path, archive_path)
