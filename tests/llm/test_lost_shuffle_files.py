"""Tests that partitions recomputed after executor loss are consistent with the remaining shuffle files."""

from fractions import Fraction

import pytest
from pyspark.sql import DataFrame, SparkSession

from civiclake.llm import queries
from civiclake.llm.corpus import read_table
from civiclake.llm.shingle_sets import build_shingle_sets


def simulate_shuffle_file_loss(spark: SparkSession, shuffle_ids: range) -> int:
    """Unregister the output of every other map task and return the number of outputs removed."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    num_lost = 0
    for shuffle_id in filter(tracker.containsShuffle, shuffle_ids):
        num_outputs = tracker.getNumAvailableOutputs(shuffle_id)
        for map_index in range(0, num_outputs, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        num_lost += num_outputs - tracker.getNumAvailableOutputs(shuffle_id)
    return num_lost


def ordered_shingles(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_shingle_sets(
        read_table(spark, source_dir, "documents"), 5, Fraction(4, 5), 2, 100_000
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.language_model_scores,
        queries.repeated_passages,
        ordered_shingles,
    ],
)
def test_results_are_unchanged_after_losing_half_the_shuffle_files(
    spark, samples, query
):
    session = spark.newSession()
    # Disable AQE coalescing: a single-task stage cannot lose only part of its output.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = query(session, str(samples / "sf0.01"))
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    expected = sorted(result_df.collect())
    assert (
        simulate_shuffle_file_loss(
            spark, range(first_shuffle_id, spark._jsc.sc().newShuffleId())
        )
        > 0
    )
    assert sorted(result_df.collect()) == expected
