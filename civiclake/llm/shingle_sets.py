"""Shingle sets for the distinct texts of a corpus, sorted by frequency and prefix-filtered for a similarity join."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm import buckets
from civiclake.llm.arrays import Groups, lengths_to_offsets, find_run_starts, slices
from civiclake.llm.buckets import (
    decode_replies,
    apply_per_bucket,
    decode_payloads,
    build_replies,
    build_messages,
    hash_to_shard,
    cogroup_with_replies,
)
from civiclake.llm.corpus import to_utf8_bytes
from civiclake.llm.words import Words

_SETS_SCHEMA = "digest binary, node bigint, size bigint, shared array<bigint>, n_shared bigint, prefix array<bigint>"

# A frequency request packs a shingle into 32 bits: 28 hash bits followed by the log2 of its count in the bucket.
# Hash collisions inflate frequencies consistently across texts, which costs time but never loses a match.
_COUNT_BITS = 4
_COUNT_MASK = (1 << _COUNT_BITS) - 1


def text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of ``text``, used as the deduplication key."""
    return F.unhex(F.substring(F.sha2(to_utf8_bytes("text"), 256), 1, 32))


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, overlap: int, bucket_bytes: int
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, ``node`` id and shingle set ``size``.

    ``shared`` lists the ``n_shared`` shingles that also occur in other texts, least frequent first. If two sets
    meet the threshold, their first ``overlap`` common shingles appear in both ``prefix`` lists. ``shared`` and
    ``prefix`` are empty if a text has too many unique shingles to match any other, which is true of most texts.
    """
    shards = buckets.estimate_bucket_count(docs, bucket_bytes)
    hashed_df = docs.select(
        text_digest().alias("digest"), to_utf8_bytes("text").alias("text")
    )
    texts = buckets.assign_hash_buckets(
        hashed_df.mapInArrow(_deduplicate_partition, "digest binary, text binary"),
        shards,
        "digest",
    )
    frequencies = apply_per_bucket(
        apply_per_bucket(texts, partial(_send_shingles, width, shards)),
        _compute_shingle_frequencies,
    )
    return cogroup_with_replies(
        texts,
        frequencies,
        partial(_order_sets, width, shards, threshold, overlap),
        _SETS_SCHEMA,
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and compress a partition's texts, so a heavily duplicated text does not skew its bucket."""
    seen: set[bytes] = set()
    for batch in batches:
        new_rows = {
            digest: row
            for row, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(new_rows)
        if new_rows:
            texts = buckets.compress_texts(batch["text"].take(list(new_rows.values())))
            yield pa.record_batch({"digest": list(new_rows), "text": texts})


def _extract_shingle_sets(
    width: int, group: pa.Table
) -> tuple[pa.Array, list[np.ndarray]]:
    digests = group["digest"].unique().sort()
    texts = buckets.decompress_texts(
        group["text"].take(pc.index_in(digests, group["digest"]))
    )
    shingles = (
        hashes
        for chunk in slices(texts)
        for hashes in Words(texts[chunk]).shingles(width)
    )
    return digests, [hashes[find_run_starts(hashes)] for hashes in shingles]


def _send_shingles(width: int, shards: int, group: pa.Table) -> pa.Table:
    shingles = np.sort(np.concatenate(_extract_shingle_sets(width, group)[1]))
    starts = find_run_starts(shingles)
    log_counts = np.minimum(
        np.frexp(np.diff(starts, append=len(shingles)))[1] - 1, _COUNT_MASK
    )
    requests = shingles[starts].astype(np.uint32) << _COUNT_BITS | log_counts.astype(
        np.uint32
    )
    return build_messages(group, hash_to_shard(shingles[starts], shards), requests)


def _compute_shingle_frequencies(parcels: pa.Table) -> pa.Table:
    """Reply with the approximate log2 document frequency of each shingle, or 0 if it occurs in only one text."""
    requests = decode_payloads(parcels, np.uint32)
    shingles = Groups(requests >> _COUNT_BITS)
    counts = shingles.reduce(np.add, np.int64(1) << (requests & _COUNT_MASK))
    return build_replies(
        parcels, shingles.spread(np.frexp(counts - 1)[1].astype(np.uint8))
    )


def _order_sets(
    width: int,
    shards: int,
    threshold: Fraction,
    overlap: int,
    group: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    digests, sets = _extract_shingle_sets(width, group)
    shingles = Groups(np.concatenate(sets))
    sizes = np.array(list(map(len, sets)))
    log_frequencies = shingles.spread(
        decode_replies(hash_to_shard(shingles.keys, shards), replies, np.uint8)
    )
    offsets = lengths_to_offsets(sizes)
    min_shared = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.diff(lengths_to_offsets(log_frequencies > 0)[offsets])
    n_shared[n_shared < min_shared] = 0

    shared = [np.empty(0, np.int64)] * len(sets)
    prefixes = shared.copy()
    for row in np.flatnonzero(n_shared):
        frequency_order = np.argsort(
            log_frequencies[offsets[row] : offsets[row + 1]], kind="stable"
        )
        shared[row] = sets[row][frequency_order[-n_shared[row] :]].view(np.int64)
        prefixes[row] = shared[row][: n_shared[row] - min_shared[row] + overlap]
    return pa.table(
        {
            "digest": digests,
            "node": np.arange(len(sets)) * shards + group["bucket"][0].as_py(),
            "size": sizes,
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "n_shared": n_shared,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )
