"""Tests for context-tree weighting (CTW) against its recursive definition, computed with exact fractions."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from civiclake.llm import queries
from civiclake.llm.scoring import score_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows


def enumerate_bit_contexts(text, depth):
    """Yield (bit prefix, context, bit) for each bit of the normalised text, most recent context byte first."""
    encoded = bytes(depth) + b" ".join([*(text or "").encode().lower().split(), b"\n"])
    for pos in range(depth, len(encoded)):
        bits = f"{encoded[pos]:08b}"
        yield from (
            (bits[:bit_index], encoded[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted(events):
    """Return the CTW weighted probability of one node's (context, bit) events."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if len(events) < 2 or not events[0][0]:
        return kt_estimate
    children = [
        [(context[1:], bit) for context, bit in events if context[0] == byte]
        for byte in {context[0] for context, _ in events}
    ]
    return (kt_estimate + math.prod(map(weighted, children))) / 2


@pytest.mark.parametrize("depth", [3, 5, 7])
def test_scores_match_reference_implementation(spark, depth):
    rng = random.Random(6)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS[:6],
                "the cat The cat the",
                "the hat",
                *[generate_text(rng, 3) for _ in range(4)],
            ]
        )
    )
    rows += [rows[7], (None, "the cat")]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 4
    ]
    events_by_prefix = {}
    for prefix, context, bit in (
        event
        for text in training_texts
        for event in enumerate_bit_contexts(text, depth)
    ):
        events_by_prefix.setdefault(prefix, []).append((context, bit))
    training_probs = {
        prefix: weighted(events) for prefix, events in events_by_prefix.items()
    }
    word_counts = Counter(
        word
        for text in training_texts
        for word in [*(text or "").encode().lower().split(), None]
    )

    expected = []
    for doc_id, text in sorted(rows, key=lambda row: -1 if row[0] is None else row[0]):
        words = [*(text or "").encode().lower().split(), None]
        unigram_score = sum(
            math.log10(
                (word_counts[word] + 0.1)
                / (word_counts.total() + 0.1 * (len(word_counts) + 1))
            )
            for word in words
        )
        ctw_score = sum(
            math.log10(
                weighted([*events_by_prefix.get(prefix, []), (context, bit)])
                / training_probs.get(prefix, 1)
            )
            for prefix, context, bit in enumerate_bit_contexts(text, depth)
        )
        num_known = sum(word in word_counts for word in words)
        held_out = doc_id is None or doc_id % 4 == 0
        expected.append(
            (
                doc_id,
                held_out,
                len(words),
                num_known,
                word_counts.total(),
                pytest.approx(unigram_score, rel=1e-12),
                pytest.approx(ctw_score),
            )
        )
    scored_df = score_documents(
        documents(spark, rows, "score"),
        F.col("doc_id") % 4 == 0,
        depth,
        bucket_bytes=50,
    )
    assert collect_sorted_rows(scored_df.drop("bits_per_byte")) == expected


def test_scores_with_duplicate_rows_are_independent_of_bucket_size(spark):
    rng = random.Random(23)
    docs_df = documents(
        spark,
        [
            (1, generate_text(rng, 20)),
            (2, generate_text(rng, 20)),
            *[(3, generate_text(rng, 20))] * 200,
        ],
    )
    single_bucket_df, multi_bucket_df = (
        score_documents(docs_df, F.col("doc_id") == 1, bucket_bytes=size)
        for size in (10**6, 2_000)
    )
    assert collect_sorted_rows(multi_bucket_df) == [
        pytest.approx(row) for row in collect_sorted_rows(single_bucket_df)
    ]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(
        documents(spark, [(1, None), (2, "word " * 300_000)]), F.lit(True)
    )
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "train_tokens", "bits_per_byte"
    ) == [(1, 0, 0, 8.0), (300_001, 0, 0, 8.0)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(score_documents(documents(spark, []), F.lit(False))) == []
    )


def test_held_out_documents_have_low_bits_per_byte(spark, samples):
    scored_df = queries.language_model_scores(spark, str(samples / "sf0.01"))
    (_, training_median), (_, held_out_median) = collect_sorted_rows(
        scored_df.groupBy("held_out").agg(F.median("bits_per_byte"))
    )
    assert training_median <= held_out_median < 2.5
