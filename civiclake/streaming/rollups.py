"""Incremental streaming aggregations with exact results, including percentiles and distinct counts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.dates import day_of
from civiclake.operators.keyed import semi_join
from civiclake.operators.skew import ROWS_PER_SHARD, salted_join, split_by_hot_keys
from civiclake.plans.tenants.entities import components
from civiclake.plans.usage.daily import (
    HISTOGRAM_SCHEMA,
    to_histogram_rows,
    merge_histogram,
    usage_from_histogram,
    usage_table,
)
from civiclake.scratch import checkpoint, on_disk
from civiclake.session import run_concurrently
from civiclake.sinks.tables import (
    PARTITION_COUNT_THRESHOLD,
    KeyedTable,
    Partitioning,
    Warehouse,
)
from civiclake.sources.landing import stream_source, verify_sources
from civiclake.streaming.runner import run_stream

Transformation = Callable[[DataFrame], DataFrame]

# Each range's task does the work of several stages, so it gets a fraction of a shuffle partition's rows.
_RANGES_PER_SHUFFLE_PARTITION = 4


class Rollup:
    """Applies micro-batches of partial aggregates to a keyed table, with no cutoff for late data.

    Partial aggregates must be granular enough to merge, such as counts per latency or per user. ``merge``
    reduces them to one row per group at that grain, and ``finish`` computes the final rows to upsert for
    the keys affected by a batch.

    Each state partition stores the last batch that updated it under its batch id, so that a replay
    overwrites it. All earlier batches are compacted into one.

    If merging barely reduces the row count, every step would reshuffle nearly all rows. To shuffle only once,
    set ``range_key`` to the partition key shared by the state and target tables. ``merge`` must then accept
    additional grouping columns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        table: KeyedTable,
        partial_schema: str,
        partitioning: Partitioning,
        merge: Callable[..., DataFrame],
        finish: Transformation,
        range_key: str | None = None,
    ):
        state_schema = f"{partial_schema}, batch bigint"
        self._state = warehouse.section("_state").keyed_table(
            name, state_schema, table.keys, partitioning
        )
        self._state.recover()
        self._table = table
        self._partitioning = partitioning
        self._merge = merge
        self._finish = finish
        self._range_key = range_key

    def __call__(self, partials_df: DataFrame, batch_id: int) -> None:
        if self._range_key:
            self._apply_in_ranges(
                checkpoint(_with_batch_id(partials_df, batch_id)), batch_id
            )
        else:
            self._apply_merged(
                checkpoint(_with_batch_id(self._merge(partials_df), batch_id)), batch_id
            )

    def _apply_merged(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_state(state_df: DataFrame) -> DataFrame:
            return _with_batch_id(
                self._merge(state_df.filter(F.col("batch") < batch_id)), batch_id - 1
            ).unionByName(batch_df)

        def publish(affected_df: DataFrame) -> None:
            self._table.upsert(self._finish(affected_df), changed_keys=batch_df)

        if self._state.is_new():
            run_concurrently(
                batch_df.sparkSession,
                [lambda: publish(batch_df), lambda: self._state.upsert(batch_df)],
            )
        else:
            publish(
                semi_join(
                    self._state.merge(batch_df, merge_state), batch_df, self._table.keys
                )
            )

    def _apply_in_ranges(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._state.is_new() and self._table.is_new():
            with self._rolled_up(batch_df) as (merged_df, final_df):
                publish = partial(self._table.upsert, final_df, clustered=True)
                run_concurrently(
                    batch_df.sparkSession,
                    [publish, lambda: self._state.upsert(merged_df, clustered=True)],
                )
        else:
            prior_df = self._state.read_partitions_of(batch_df).filter(
                F.col("batch") < batch_id
            )
            with self._rolled_up(
                batch_df.unionByName(_with_batch_id(prior_df, batch_id - 1))
            ) as (merged_df, final_df):
                self._table.upsert(
                    semi_join(final_df, batch_df, self._table.keys),
                    changed_keys=batch_df,
                )
                # Update the state last: this moves the files needed to recompute lost partitions of merged_df.
                self._state.merge(batch_df, lambda _: merged_df, clustered=True)

    @contextmanager
    def _rolled_up(
        self, partials_df: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the merged partial aggregates and the final rows, both clustered by partition.

        Each key range contains whole groups and spans few table partitions, so merging, final aggregation and
        writing share one shuffle, while a large partition is still split across many tasks. Only hot keys are
        shuffled separately.
        """
        regular_df, hot_df = split_by_hot_keys(partials_df, self._table.keys)
        other_keys = [key for key in self._table.keys if key != self._range_key]
        repartitioned_df = regular_df.repartitionByRange(
            self._range_count(regular_df), self._range_key, *other_keys
        )
        with on_disk(self._merge(repartitioned_df, "batch")) as merged_df:
            final_df = self._finish(merged_df)
            if hot_df is not None:
                hot_merged_df = checkpoint(self._merge(hot_df, "batch"))
                merged_df = merged_df.unionByName(
                    hot_merged_df.hint("rebalance", self._range_key)
                )
                final_df = final_df.unionByName(
                    self._finish(hot_merged_df).hint("rebalance", self._range_key)
                )
            # Checkpoint first, so that no task holds aggregation state while also sorting rows for the write.
            yield merged_df, checkpoint(final_df)

    def _range_count(self, df: DataFrame) -> int:
        """Return a range partition count that limits both the rows and the table partitions per task."""
        num_rows, num_partitions = df.selectExpr(
            "count(*)", f"count(DISTINCT {self._partitioning.expression})"
        ).first()
        max_ranges = _RANGES_PER_SHUFFLE_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return min(
            1
            + max(
                num_rows // ROWS_PER_SHARD, num_partitions // PARTITION_COUNT_THRESHOLD
            ),
            max_ranges,
        )


def stream_daily_usage(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``daily_usage`` from the stream of model calls, and return the table."""
    verify_sources(spark, source_dir, "model_calls")
    warehouse = Warehouse(spark, output_dir)
    table = usage_table(warehouse)
    by_day = Partitioning.by_day("day")
    finish = partial(usage_from_histogram, clustered=True)
    rollup = Rollup(
        warehouse,
        "daily_usage",
        table,
        HISTOGRAM_SCHEMA,
        by_day,
        merge_histogram,
        finish,
        range_key="day",
    )
    calls_df = stream_source(spark, source_dir, "model_calls", files_per_batch).drop(
        "call_id", "logged_at"
    )
    run_stream(to_histogram_rows(calls_df), rollup, warehouse, "daily_usage", every)
    return table.read()


def stream_participation_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return the daily participation and distinct participant counts for each space."""
    verify_sources(spark, source_dir, "participations", "platform_records")
    warehouse = Warehouse(spark, output_dir)
    keys = ["client", "day", "ps_title"]
    key_schema = "client string, day date, ps_title string"
    table = warehouse.keyed_table(
        "daily_participation",
        f"{key_schema}, participation_count bigint, participating_user_count bigint",
        keys,
        Partitioning.by_month("day"),
    )

    def to_partials(batch_df: DataFrame) -> DataFrame:
        # Aggregating before the join would cost an extra shuffle, so skewed components are salted by row instead.
        indexed_df = batch_df.selectExpr(
            "*",
            "bigint(participation_id IS NOT NULL) AS acts",
            "monotonically_increasing_id() AS row",
        )
        components_df = components(spark, source_dir, "ps_title")
        joined_df = salted_join(
            indexed_df,
            components_df,
            ["client", "component_id"],
            spread_by=["row"],
            how="inner",
        )
        return joined_df.select(*keys, "user_id", "acts")

    def merge(partials_df: DataFrame, *extra_keys: str) -> DataFrame:
        return partials_df.groupBy(*keys, "user_id", *extra_keys).agg(
            F.expr("sum(acts) AS acts")
        )

    def finish(partials_df: DataFrame) -> DataFrame:
        # Each user has one row per batch id. Flagging the first needs one sort, whereas DISTINCT needs two hash tables.
        is_first = (
            F.row_number().over(Window.partitionBy("user_id", *keys).orderBy("batch"))
            == 1
        )
        return (
            partials_df.withColumn("is_first", is_first)
            .groupBy(*keys)
            .agg(
                F.expr("sum(acts) AS participation_count"),
                F.expr(
                    "count(user_id) FILTER (WHERE is_first) AS participating_user_count"
                ),
            )
        )

    events_df = (
        stream_source(spark, source_dir, "participations", files_per_batch)
        .filter("participation_date IS NOT NULL")
        .select(
            "client",
            "component_id",
            "user_id",
            "participation_id",
            day_of("participation_date").alias("day"),
        )
    )
    partial_schema = f"{key_schema}, user_id bigint, acts bigint"
    by_day = Partitioning.by_day("day")
    rollup = Rollup(
        warehouse,
        "daily_participation",
        table,
        partial_schema,
        by_day,
        merge,
        finish,
        range_key="day",
    )
    run_stream(
        events_df,
        lambda df, batch_id: rollup(to_partials(df), batch_id),
        warehouse,
        "daily_participation",
        every,
    )
    return table.read()


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.expr(f"{batch_id}L"))
