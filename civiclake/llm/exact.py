"""Exact duplicate detection using counting quotient filters, verified by byte-for-byte comparison.

Each partition counts its text fingerprints in one filter per fingerprint range. The filters for each range are
merged, and only texts whose fingerprint occurs more than once are compared. Even a heavily duplicated text
takes just one entry per filter, and its comparison is partially aggregated before the shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import find_run_starts
from civiclake.llm.buckets import apply_per_bucket
from civiclake.llm.corpus import (
    get_shuffle_partitions,
    make_temp_column_names,
    to_utf8_bytes,
)
from civiclake.llm.quotient_filter import CountingQuotientFilter, merge_entries
from civiclake.scratch import checkpoint

MAX_BROADCAST_FINGERPRINTS = 2_000_000


def mark_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking the largest ``doc_id`` per distinct ``text`` as kept.

    Null text is treated as empty, and texts are compared in full. Null ids rank below all others. Exactly one
    row per group is kept, even with duplicate rows or ids. Existing columns with these three names are
    overwritten. Lowering ``fingerprint_bits`` yields more candidates to compare but never changes the result.
    """
    hash_col, row_id_col, group_col = make_temp_column_names(
        docs, "fingerprint", "row", "group"
    )
    text = to_utf8_bytes("text")
    hashed = docs.withColumn(
        hash_col, F.shiftrightunsigned(F.xxhash64(text), 64 - fingerprint_bits)
    )
    dup_hashes = checkpoint(
        find_duplicate_fingerprints(hashed.select(hash_col), fingerprint_bits).toDF(
            hash_col
        )
    )
    if dup_hashes.count() <= MAX_BROADCAST_FINGERPRINTS:
        dup_hashes = F.broadcast(dup_hashes)

    unique_docs = hashed.join(dup_hashes, hash_col, "anti").withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("bigint"),
            "kept": F.lit(True),
        }
    )
    candidates = checkpoint(
        hashed.join(dup_hashes, hash_col, "semi").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    groups = candidates.groupBy(text.alias("text")).agg(
        F.max(F.struct("doc_id", F.col(row_id_col).alias("row"))).alias("keeper"),
        F.count("*").alias("size"),
    )
    # Checkpoint because Spark splits a skewed join only if neither side has just been aggregated on the join key.
    groups = checkpoint(groups.select(F.struct("*").alias(group_col)))
    canonical = F.col(group_col)["keeper"]
    verified_docs = candidates.join(
        groups, text == F.col(group_col)["text"]
    ).withColumns(
        {
            "keep_id": canonical["doc_id"],
            "group_size": F.col(group_col)["size"],
            "kept": F.col(row_id_col) == canonical["row"],
        }
    )
    return unique_docs.unionByName(verified_docs.drop(row_id_col, group_col)).drop(
        hash_col
    )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, fan_out_bits: int = 8
) -> DataFrame:
    """Return the values that occur more than once in a single column of ``bits``-bit integers.

    A bucket id is a fingerprint prefix followed by bits of the source partition id. Each merge pass replaces up
    to ``fan_out_bits`` partition bits with prefix bits. Regardless of the partition count, a task therefore
    writes a few hundred well-filled filters and reads about one partition's worth of data.
    """
    if not 2 <= bits <= 62:
        raise ValueError("fingerprints must have 2 to 62 bits")
    bucket_bits = min(get_shuffle_partitions(fingerprints).bit_length(), bits - 1)
    prefix_lengths = [*range(fan_out_bits, bucket_bits, fan_out_bits), bucket_bits]

    def split_by_prefix(
        values: np.ndarray, counts: np.ndarray, source_id: int, prefix_bits: int
    ) -> pa.Table:
        width = bits - prefix_bits
        source_bits = bucket_bits - prefix_bits
        starts = find_run_starts(values >> width)
        filters = [
            CountingQuotientFilter.build(
                values[start:end] % (1 << width), counts[start:end], width
            ).to_bytes()
            for start, end in pairwise([*starts, len(values)])
        ]
        bucket_ids = values[starts] >> width << source_bits | source_id % (
            1 << source_bits
        )
        return pa.table({"bucket": bucket_ids.astype(np.int32), "filter": filters})

    def merge_filters(
        group: pa.Table, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        values, counts = merge_entries(
            map(CountingQuotientFilter.from_bytes, group["filter"].to_pylist())
        )
        return (
            group["bucket"][0].as_py()
            >> (bucket_bits - prefix_bits)
            << (bits - prefix_bits)
            | values,
            counts,
        )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := [
            batch.column(0).to_numpy() for batch in batches if batch.num_rows
        ]:
            values, counts = np.unique(np.concatenate(columns), return_counts=True)
            yield from split_by_prefix(
                values, counts, TaskContext.get().partitionId(), prefix_lengths[0]
            ).to_batches()

    def rebucket_filters(
        prefix_bits: int, next_prefix_bits: int, group: pa.Table
    ) -> pa.Table:
        return split_by_prefix(
            *merge_filters(group, prefix_bits),
            group["bucket"][0].as_py(),
            next_prefix_bits,
        )

    def extract_duplicates(group: pa.Table) -> pa.Table:
        values, counts = merge_filters(group, bucket_bits)
        return pa.table({"fingerprint": values[counts > 1]})

    schema = "bucket int, filter binary"
    filters = fingerprints.mapInArrow(build_filters, schema)
    for prefix_bits, next_prefix_bits in pairwise(prefix_lengths):
        filters = apply_per_bucket(
            filters, partial(rebucket_filters, prefix_bits, next_prefix_bits), schema
        )
    return apply_per_bucket(filters, extract_duplicates, "fingerprint bigint")
