"""Tests for Order MinHash against a pure Python reference implementation."""

import random
from collections import Counter

import regex
import xxhash

from civiclake.llm.fingerprints import fingerprint_similarity, with_fingerprint
from civiclake.operators.bounded import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def spark_hash(*values: bytes) -> int:
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def high_bits(hash_value: int) -> bytes:
    return (int.from_bytes(hash_value.to_bytes(8), signed=True) >> 28).to_bytes(
        8, "little", signed=True
    )


def brute_force_fingerprint(text):
    tokens = [
        token.encode()
        for token in regex.findall(r"[^ \t-\r\p{Han}]{1,8}|\p{Han}", text or "")
    ]
    counts = Counter()
    slots = [[] for _ in range(128)]
    for position in range(max(len(tokens) - 1, 1) if tokens else 0):
        k_mer_hash = spark_hash(*tokens[position : position + 2])
        k_mer = high_bits(k_mer_hash)
        occurrence_hash = (
            spark_hash(k_mer, counts[k_mer].to_bytes(4, "little"))
            if counts[k_mer]
            else k_mer_hash
        )
        counts[k_mer] += 1
        slots[occurrence_hash >> 57].append((occurrence_hash >> 28 << 28, position))
    signature = []
    # Hashes sort as signed integers.
    for slot_id in [*range(64, 128), *range(64)]:
        if min_hashes := sorted(sorted(slots[slot_id])[:2], key=lambda item: item[1]):
            signature.append(
                slot_id << 32
                | spark_hash(*[item.to_bytes(8, "little") for item, _ in min_hashes])
                >> 32
            )
    return " ".join(f"{slot:X}" for slot in signature)


def compute_similarities(spark, pairs):
    df = create_literal_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "row int, one string, other string",
    )
    df = with_fingerprint(with_fingerprint(df, "one", "one"), "other", "other")
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("row", fingerprint_similarity("one", "other"))
        )
    ]


def test_fingerprints_match_brute_force(spark):
    rng = random.Random(10)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *[generate_text(rng, num_words) for num_words in (2, 30, 900, 60_000)],
            ]
        ),
        (None, "x"),
    ]
    result_df = with_fingerprint(
        documents(spark, rows, "signature"), output="signature"
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "signature"),
        [(doc_id, brute_force_fingerprint(text)) for doc_id, text in rows],
    )
    assert preserves_conflicting_columns(
        result_df
    ) and "Python" not in get_physical_plan(result_df)


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(11)
    text = generate_text(rng, 2000)
    scores = compute_similarities(
        spark,
        [
            (text, replace_random_words(rng, text, num_edits))
            for num_edits in (0, 40, 200, 600, 20_000)
        ],
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.1
    )


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    rng = random.Random(12)
    first = generate_text(rng, 1500)
    second = generate_text(rng, 1500)
    swapped, repeated = compute_similarities(
        spark, [(f"{first} {second}", f"{second} {first}"), (first, f"{first} {first}")]
    )
    assert 0.3 < swapped < 0.7 and 0.1 < repeated < 0.45


def test_handles_empty_texts_and_dataframes(spark):
    assert compute_similarities(
        spark, [(None, ""), ("", "word"), ("word", "word")]
    ) == [1, 0, 1]
    assert collect_sorted_rows(with_fingerprint(documents(spark, []))) == []
