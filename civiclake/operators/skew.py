"""Parallelism and skew handling for inputs with few partitions or hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.bounded import create_literal_df

ROWS_PER_SHARD = 20_000
MAX_HOT_KEYS = 10_000

# Expected sample size for one full shard, enough to detect a key of twice that size with high probability.
_SAMPLES_PER_SHARD = 25
# Shards are hash-partitioned, so several per task keep the load balanced despite collisions.
_SHARDS_PER_TASK = 4
# Prevents a large cluster from splitting a small table into thousands of tiny files.
_TASKS_PER_SPLIT = 8


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count for expensive work on a scan or checkpoint: one per split, or more to use idle cores."""
    num_splits = max(df.rdd.getNumPartitions(), 1)
    return max(
        num_splits,
        min(
            num_splits * _TASKS_PER_SPLIT,
            df.sparkSession.sparkContext.defaultParallelism,
        ),
    )


def spread(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small scan across more cores before expensive per-row work, such as parsing JSON.

    A Parquet row group is read by a single task, and a few megabytes can take a minute to parse.
    A scan with more splits than cores is returned unchanged, so large tables are not shuffled.
    """
    num_tasks = estimate_task_count(df)
    return (
        df
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else df.repartition(num_tasks, unique_column)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_shard: int = ROWS_PER_SHARD
) -> dict[int, int]:
    """Map the ``xxhash64`` of each key with more than ``rows_per_shard`` rows to the number of shards it needs.

    Counts are estimated from a sample. At most the ``MAX_HOT_KEYS`` largest keys are collected, so a key
    beyond that limit has at most 0.01% of the rows. Callers use the output only for partitioning,
    so it never affects query results.
    """
    fraction = min(1.0, _SAMPLES_PER_SHARD / rows_per_shard)
    max_shards = _SHARDS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    top_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg(F.ceil(F.count("*") / (fraction * rows_per_shard)).alias("shards"))
        .filter("shards > 1")
        .orderBy(F.desc("shards"))
        .take(MAX_HOT_KEYS)
    )
    return {row.key_hash: min(row.shards, max_shards) for row in top_keys}


def has_hot_key(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    """Return a predicate that matches rows whose key was returned by ``find_hot_keys``."""
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    return (
        F.expr(f"xxhash64({', '.join(keys)}) IN ({hashes})")
        if hot_keys
        else F.lit(False)
    )


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed rows and hot-key rows. The latter is None if there are no hot keys."""
    if not (hot_keys := find_hot_keys(df, keys)):
        return df, None
    is_hot = has_hot_key(keys, hot_keys)
    return df.filter(~is_hot), df.filter(is_hot)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    hot_keys: dict[int, int] | None = None,
    prepare: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Perform a left or inner join, salting the hot keys of ``left_df`` to distribute them across tasks.

    Spark only splits a skewed join when both sides come directly from a shuffle, which is not the case if
    one was just aggregated by the join key. It also cannot detect a key with a small input and a large
    join output.

    Hot keys are sharded by a hash of ``spread_by``, and only their rows in ``right_df`` are replicated,
    once per shard. All other keys join unsalted, and without hot keys this is a plain join. Pass
    ``hot_keys`` if they can be sampled from a cheaper source than ``left_df``.

    ``prepare`` receives the left side and the join keys, including the salt. Any work it partitions
    by those keys shares the join's shuffle.
    """

    def prepare_and_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (prepare(left, on) if prepare else left).join(right, on, how)

    if hot_keys is None:
        hot_keys = find_hot_keys(left_df, keys)
    if not hot_keys:
        return prepare_and_join(left_df, right_df, list(keys))
    # Safe to broadcast: at most MAX_HOT_KEYS rows with two numeric columns.
    shard_counts = F.broadcast(
        create_literal_df(
            left_df.sparkSession, list(hot_keys.items()), "key_hash bigint, shards int"
        )
    )

    def with_shard_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("key_hash", F.xxhash64(*keys))
            .join(shard_counts, "key_hash", "left")
            .fillna(1, "shards")
        )

    salted_df = with_shard_count(left_df).select(
        *left_df.columns, F.pmod(F.hash(*spread_by), F.col("shards")).alias("salt")
    )
    replicated_df = with_shard_count(right_df).select(
        *right_df.columns, F.expr("explode(sequence(0, shards - 1)) AS salt")
    )
    return prepare_and_join(salted_df, replicated_df, [*keys, "salt"]).drop("salt")
