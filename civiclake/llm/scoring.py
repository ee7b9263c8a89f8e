"""Language-model scoring with context-tree weighting and a smoothed word-unigram baseline.

The model is built from counts over all training documents and stays distributed across the cluster:

1. Each bucket of texts sends its distinct byte n-grams and words to shards, which aggregate their counts.
2. The n-grams are repartitioned by their last three bytes of context, so each subtree is weighted in a single task.
3. Using one summary per subtree, the next two levels are weighted per bit prefix and last byte, followed by the roots.
4. Mixtures, and then a code length per n-gram, are propagated back to the texts along the same path.

Group sizes are bounded by the byte alphabet, regardless of corpus size or word frequency.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm import buckets
from civiclake.llm.arrays import (
    Groups,
    sliding_uint64,
    mix,
    lengths_to_offsets,
    records,
    slices,
)
from civiclake.llm.buckets import (
    decode_replies,
    apply_per_bucket,
    decode_payloads,
    build_replies,
    build_messages,
    hash_to_shard,
    cogroup_with_replies,
)
from civiclake.llm.context_tree import UNMIXED, LeafTier, Tier
from civiclake.llm.corpus import to_utf8_bytes
from civiclake.llm.words import Words

SMOOTHING = 0.1

_TOP_DEPTHS = 3
_END_BYTE, _END_WORD = b"\n", 0

_LOCAL_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_TOTAL_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])
_SUBTREE_DTYPE = np.dtype([("key", "<u4"), ("sums", "<f8", 3)])
_MIXTURE_DTYPE = np.dtype([("masses", "<f8", 3)])
_CODE_LENGTH = np.dtype("<f4")
_WORD_COUNT = np.dtype("<i8")

_SCORES_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, n_bytes bigint, bits double
"""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 5,
    bucket_bytes: int = buckets.BUCKET_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, and score the full ``text`` of every document.

    Both models split text into words, lowercase A to Z, and append an end marker. The tree encodes each word's bytes
    and a space, then a final line feed, predicting each byte from the previous ``depth`` bytes. Returns per row:

    - ``doc_id`` and ``held_out``;
    - ``score``, the tree's log10 probability, and its code length in ``bits_per_byte``;
    - ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and the unigram's log10 ``base_score``.

    Null or empty text is scored as the end marker alone. A null ``held_out`` is treated as true. Duplicate rows are
    each counted in training and scored. With no training rows, every byte costs eight bits. Other columns are
    ignored. Words are identified by 64-bit hashes.
    """
    if not _TOP_DEPTHS <= depth <= 7:
        raise ValueError(f"depth must be between {_TOP_DEPTHS} and 7")
    shards = buckets.estimate_bucket_count(docs, bucket_bytes)
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        to_utf8_bytes("text").alias("text"),
    )
    texts = buckets.assign_balanced_buckets(input_df, shards, bucket_bytes)

    counts = apply_per_bucket(texts, partial(_count_features, depth, shards))
    ngrams = apply_per_bucket(counts, partial(_aggregate_ngram_counts, depth, shards))
    subtrees = apply_per_bucket(ngrams, partial(_summarise_subtrees, depth, shards))
    roots = apply_per_bucket(apply_per_bucket(subtrees, _summarise_branches), _mix_root)
    mixtures = cogroup_with_replies(subtrees, roots, _mix_branches)
    code_lengths = cogroup_with_replies(
        ngrams, mixtures, partial(_compute_ngram_code_lengths, depth, shards)
    )
    feature_scores = cogroup_with_replies(
        counts, code_lengths, partial(_reply_with_feature_scores, depth, shards)
    )
    scored_df = cogroup_with_replies(
        texts, feature_scores, partial(_score_texts, depth, shards), _SCORES_SCHEMA
    )

    vocab_stats = apply_per_bucket(
        counts, partial(_aggregate_word_counts, shards), "tokens bigint, words bigint"
    )
    totals = vocab_stats.select(
        F.struct(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in vocab_stats.columns]
        )
    )
    smoothed_total = F.col("totals.tokens") + SMOOTHING * (F.col("totals.words") + 1)
    return scored_df.withColumn("totals", totals.scalar()).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.col("totals.tokens").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(smoothed_total)).alias(
            "base_score"
        ),
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


class _Features:
    """Dictionary-encoded features (n-grams or words) of a bucket's texts. Each text must have at least one."""

    def __init__(
        self,
        batches: list[tuple[np.ndarray, np.ndarray]],
        shards: int,
        first_shard: int,
    ):
        keys, counts = zip(*batches, strict=True)
        encoded = pa.chunked_array(keys).dictionary_encode()
        self._parts = [
            (chunk.indices.to_numpy(), chunk_counts)
            for chunk, chunk_counts in zip(encoded.chunks, counts, strict=True)
        ]
        self._sorted = Groups(encoded.chunks[-1].dictionary.to_numpy())
        self.per_text = np.concatenate(counts)
        self.shards = first_shard + hash_to_shard(mix(self._sorted.keys), shards)

    def counted(self, text_mask: np.ndarray) -> np.ndarray:
        """Return every distinct feature with its count in the texts selected by ``text_mask``."""
        totals = np.zeros(len(self.shards), np.int64)
        offset = 0
        for indices, counts in self._parts:
            np.add.at(
                totals,
                indices[np.repeat(text_mask[offset : offset + len(counts)], counts)],
                1,
            )
            offset += len(counts)
        return records(
            _LOCAL_COUNT_DTYPE, self._sorted.keys, self._sorted.reduce(np.add, totals)
        )

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum the feature values for each text."""
        values = self._sorted.spread(values)
        sums = [
            np.add.reduceat(
                values.take(indices), lengths_to_offsets(counts)[:-1], dtype=float
            )
            for indices, counts in self._parts
        ]
        return np.concatenate(sums)


def _extract_features(
    depth: int, shards: int, group: pa.Table
) -> tuple[_Features, _Features]:
    """Extract a bucket's n-grams and words, assigning n-grams to the first ``shards`` shards and words to the next."""
    texts = group["text"].chunk(0)
    batches = [texts[batch_slice] for batch_slice in slices(texts)]
    ngrams = _Features([_extract_ngrams(batch, depth) for batch in batches], shards, 0)
    return ngrams, _Features(
        [_extract_words(batch) for batch in batches], shards, shards
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    normalised = [
        b" ".join([*text.lower().split(), _END_BYTE]) for text in texts.to_pylist()
    ]
    lengths = np.array(list(map(len, normalised)))
    ngrams = sliding_uint64(np.frombuffer(b"".join([bytes(7), *normalised]), np.uint8))[
        :-7
    ] >> 8 * (7 - depth)
    # Zero out context bytes that fall before the start of each text.
    for position in range(depth):
        ngrams[
            lengths_to_offsets(lengths)[:-1][lengths > position] + position
        ] &= ~np.uint64((1 << 8 * (depth - position)) - 1)
    return ngrams, lengths


def _extract_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return (
        np.insert(words.hashes, words.offsets[1:], _END_WORD),
        np.diff(words.offsets) + 1,
    )


def _count_features(depth: int, shards: int, group: pa.Table) -> pa.Table:
    train_mask = ~group["held_out"].to_numpy()
    return pa.concat_tables(
        build_messages(group, features.shards, features.counted(train_mask))
        for features in _extract_features(depth, shards, group)
    )


def _sum_feature_counts(parcels: pa.Table) -> tuple[Groups, np.ndarray]:
    local_counts = decode_payloads(parcels, _LOCAL_COUNT_DTYPE)
    features = Groups(local_counts["key"].copy())
    return features, features.reduce(np.add, local_counts["count"].astype(np.int64))


def _is_word_shard(shards: int, parcels: pa.Table) -> bool:
    return parcels["bucket"][0].as_py() >= shards


def _assign_context_shards(depth: int, shards: int, ngrams: np.ndarray) -> np.ndarray:
    return hash_to_shard(
        mix(ngrams >> 8 * (depth - _TOP_DEPTHS) & (1 << 8 * _TOP_DEPTHS) - 1), shards
    )


def _aggregate_ngram_counts(depth: int, shards: int, parcels: pa.Table) -> pa.Table:
    ngrams, totals = _sum_feature_counts(
        parcels[:0] if _is_word_shard(shards, parcels) else parcels
    )
    return build_messages(
        parcels,
        _assign_context_shards(depth, shards, ngrams.keys),
        records(_TOTAL_COUNT_DTYPE, ngrams.keys, totals),
    )


def _aggregate_word_counts(shards: int, parcels: pa.Table) -> pa.Table:
    _, totals = _sum_feature_counts(
        parcels if _is_word_shard(shards, parcels) else parcels[:0]
    )
    return pa.table(
        {"tokens": [int(totals.sum())], "words": [int(np.count_nonzero(totals))]}
    )


def _build_subtrees(
    depth: int, shards: int, parcels: pa.Table
) -> tuple[LeafTier, np.ndarray]:
    """Return the weighted subtrees for a shard's n-grams, and the branch shard of each parent node."""
    ngrams = decode_payloads(parcels, _TOTAL_COUNT_DTYPE)
    tier = LeafTier(ngrams["key"], ngrams["count"], depth, depth - _TOP_DEPTHS + 1)
    return tier, hash_to_shard(mix(tier.parent_keys >> 8), shards)


def _build_branch_tier(parcels: pa.Table) -> Tier:
    """Build the levels between the subtrees and the roots. A root's key is its bit prefix, also used as its shard."""
    subtrees = decode_payloads(parcels, _SUBTREE_DTYPE)
    return Tier(subtrees["key"], subtrees["sums"], _TOP_DEPTHS - 1, leaves=False)


def _summarise_subtrees(depth: int, shards: int, parcels: pa.Table) -> pa.Table:
    tier, branch_shards = _build_subtrees(depth, shards, parcels)
    return build_messages(
        parcels,
        branch_shards,
        records(_SUBTREE_DTYPE, tier.parent_keys, tier.parent_sums),
    )


def _summarise_branches(parcels: pa.Table) -> pa.Table:
    tier = _build_branch_tier(parcels)
    return build_messages(
        parcels,
        tier.parent_keys,
        records(_SUBTREE_DTYPE, tier.parent_keys, tier.parent_sums),
    )


def _mix_root(parcels: pa.Table) -> pa.Table:
    branches = decode_payloads(parcels, _SUBTREE_DTYPE)
    return build_replies(
        parcels,
        records(
            _MIXTURE_DTYPE,
            Tier(branches["key"], branches["sums"], 1, leaves=False).mix(UNMIXED),
        ),
    )


def _mix_branches(parcels: pa.Table, roots: pa.Table) -> pa.Table:
    tier = _build_branch_tier(parcels)
    return build_replies(
        parcels,
        records(
            _MIXTURE_DTYPE,
            tier.mix(decode_replies(tier.parent_keys, roots, _MIXTURE_DTYPE)["masses"]),
        ),
    )


def _compute_ngram_code_lengths(
    depth: int, shards: int, parcels: pa.Table, mixtures: pa.Table
) -> pa.Table:
    tier, branch_shards = _build_subtrees(depth, shards, parcels)
    return build_replies(
        parcels,
        tier.code_lengths(
            decode_replies(branch_shards, mixtures, _MIXTURE_DTYPE)["masses"]
        ).astype(_CODE_LENGTH),
    )


def _reply_with_feature_scores(
    depth: int, shards: int, parcels: pa.Table, code_lengths: pa.Table
) -> pa.Table:
    features, totals = _sum_feature_counts(parcels)
    if _is_word_shard(shards, parcels):
        return build_replies(parcels, features.spread(totals.astype(_WORD_COUNT)))
    ngram_code_lengths = decode_replies(
        _assign_context_shards(depth, shards, features.keys), code_lengths, _CODE_LENGTH
    )
    return build_replies(parcels, features.spread(ngram_code_lengths))


def _score_texts(
    depth: int, shards: int, group: pa.Table, answers: pa.Table
) -> pa.Table:
    ngrams, words = _extract_features(depth, shards, group)
    n_ngram_replies = int(np.searchsorted(answers["sender"].to_numpy(), shards))
    word_counts = decode_replies(words.shards, answers[n_ngram_replies:], _WORD_COUNT)
    return pa.table(
        {
            "doc_id": group["doc_id"],
            "held_out": group["held_out"],
            "n_tokens": words.per_text,
            "n_known": words.summed(word_counts > 0).astype(np.int64),
            "log_counts": words.summed(np.log10(word_counts + SMOOTHING)),
            "n_bytes": ngrams.per_text,
            "bits": ngrams.summed(
                decode_replies(ngrams.shards, answers[:n_ngram_replies], _CODE_LENGTH)
            ),
        }
    )
