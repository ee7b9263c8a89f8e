"""Corpus-wide lookups for features too numerous to explode into rows, such as shingles or byte n-grams.

Texts are shuffled once into buckets of a few megabytes. Each bucket sends its *distinct* features to shards,
so even a very frequent feature is sent only once per bucket. Shards reply in request order, and a cogroup
joins the replies back to the bucket's texts. Spark reuses the text shuffle for both steps.

Each message between two groups is a single row with a payload of fixed-width records, which reduces the
shuffle cost per feature from a whole row to a few bytes.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import binary_array, flatten, find_run_starts
from civiclake.llm.corpus import get_shuffle_partitions, to_utf8_bytes
from civiclake.llm.memory import release_memory
from civiclake.scratch import checkpoint

MESSAGE_SCHEMA = "bucket int, sender int, payload binary"

BUCKET_BYTES = 8 << 20
_MIN_BUCKET_BYTES = 256 << 10
# Expected sampled rows per bucket of text, enough to almost always detect duplicates that would fill two buckets.
_SAMPLES_PER_BUCKET = 25


def estimate_bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    """Estimate the buckets needed for the ``text`` column. Small corpora use smaller buckets for parallelism."""
    total_bytes = docs.agg(F.sum(F.length(to_utf8_bytes("text")) + 1)).first()[0] or 1
    return max(
        math.ceil(total_bytes / bucket_bytes),
        min(get_shuffle_partitions(docs), total_bytes // _MIN_BUCKET_BYTES),
    )


def assign_hash_buckets(
    df: DataFrame, num_buckets: int, *keys: Column | str
) -> DataFrame:
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
    )


def assign_balanced_buckets(
    df: DataFrame, num_buckets: int, bucket_bytes: int
) -> DataFrame:
    """Add a ``bucket`` column, stable across recomputation, by hashing ``doc_id`` and the binary ``text``.

    To avoid skew, rows with enough duplicates to fill a bucket are salted across all buckets. The duplicates are
    indistinguishable, so they get generated ids and are checkpointed to keep the assignment stable. Skewed rows
    are detected by sampling, which affects only the distribution and never the results.
    """
    row_hash = F.xxhash64("doc_id", "text")
    row_bytes = F.length("text") + 1
    stride = F.lit(bucket_bytes / _SAMPLES_PER_BUCKET)
    overflows = (F.count("*") > 1) & (
        F.sum(F.greatest(row_bytes, stride)) > bucket_bytes
    )
    sampled = df.filter(F.rand(0) * stride < row_bytes).groupBy(
        row_hash.alias("identity")
    )
    hot_keys = checkpoint(sampled.agg(overflows.alias("overflows")).filter("overflows"))
    if hot_keys.isEmpty():
        return assign_hash_buckets(df, num_buckets, row_hash)
    unskewed, skewed = (
        df.join(hot_keys, row_hash == F.col("identity"), how)
        for how in ("anti", "semi")
    )
    salted = checkpoint(
        assign_hash_buckets(skewed, num_buckets, F.monotonically_increasing_id())
    )
    return assign_hash_buckets(unskewed, num_buckets, row_hash).unionByName(salted)


def compress_texts(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd before a shuffle. Prose is about 50% larger with Spark's fast shuffle codec."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array((compress(text.as_py()) for text in texts), pa.binary())


def decompress_texts(texts: pa.ChunkedArray) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, texts.to_pylist()),
        pa.large_binary(),
    )


def apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    def apply(group: pa.Table) -> pa.Table:
        result = func(group.combine_chunks())
        release_memory()
        return result

    return df.groupBy("bucket").applyInArrow(apply, schema)


def cogroup_with_replies(
    df: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each bucket's rows and its replies, with the replies sorted by sender."""

    def apply(group: pa.Table, messages: pa.Table) -> pa.Table:
        result = func(group.combine_chunks(), messages.sort_by("sender"))
        release_memory()
        return result

    return (
        df.groupBy("bucket")
        .cogroup(replies.groupBy("bucket"))
        .applyInArrow(apply, schema)
    )


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map well-mixed hashes to shard ids using their high 32 bits. The mapping preserves sort order."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int32)


def build_messages(
    group: pa.Table, shard_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack records into one message per destination shard, with the bucket of ``group`` as the sender."""
    order = _argsort_by_shard(shard_ids)
    shard_ids = shard_ids[order]
    starts = find_run_starts(shard_ids)
    return pa.table(
        {
            "bucket": shard_ids[starts].astype(np.int32),
            "sender": pa.repeat(group["bucket"][0], len(starts)),
            "payload": binary_array(
                records.take(order), np.append(starts, len(records))
            ),
        }
    )


def decode_payloads(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    return flatten(messages["payload"])[0].view(dtype)


def build_replies(messages: pa.Table, results: np.ndarray) -> pa.Table:
    """Build reply messages containing one result per received record."""
    offsets = flatten(messages["payload"])[1]
    payload = binary_array(results, offsets // (offsets[-1] // len(results)))
    return pa.table(
        {"bucket": messages["sender"], "sender": messages["bucket"], "payload": payload}
    )


def decode_replies(
    shard_ids: np.ndarray, replies: pa.Table, dtype: np.dtype
) -> np.ndarray:
    """Decode replies and restore the original order of the records sent to ``shard_ids``."""
    results = np.empty(len(shard_ids), dtype)
    results[_argsort_by_shard(shard_ids)] = decode_payloads(replies, dtype)
    return results


def _argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    # Downcast first, because NumPy uses radix sort for narrow integer types.
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
