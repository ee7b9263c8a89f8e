"""Tests for assigning documents to size-bounded buckets."""

import random

import pytest
from pyspark.sql import functions as F

from civiclake.llm.buckets import estimate_bucket_count, assign_balanced_buckets
from civiclake.llm.corpus import to_utf8_bytes
from tests.llm.support import documents, get_physical_plan, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

BUCKET_BYTES = 10_000


def assign_test_buckets(spark, rows):
    docs_df = documents(spark, rows).select(
        "doc_id", to_utf8_bytes("text").alias("text")
    )
    return assign_balanced_buckets(
        docs_df, estimate_bucket_count(docs_df, BUCKET_BYTES), BUCKET_BYTES
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_buckets(spark, doc_id):
    rng = random.Random(20)
    rows = [(i, generate_text(rng, 12)) for i in range(3000)] + [
        (doc_id, generate_text(rng, 12))
    ] * 1500
    result_df = assign_test_buckets(spark, rows)
    bucket_sizes_df = result_df.groupBy("bucket").agg(F.sum(F.length("text")))
    assert (
        max(size for _, size in collect_sorted_rows(bucket_sizes_df)) < 2 * BUCKET_BYTES
    )
    assert_same_rows(
        collect_sorted_rows(result_df.select("doc_id", F.col("text").cast("string"))),
        rows,
    )


def test_distinct_rows_are_bucketed_without_join_regardless_of_length(spark):
    rng = random.Random(21)
    rows = [
        (1, generate_text(rng, 20_000)),
        *[(i, generate_text(rng, 12)) for i in range(2, 500)],
    ]
    assert "Join" not in get_physical_plan(assign_test_buckets(spark, rows))
