"""Tests for maximal repeat detection and removal against a brute-force reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from civiclake.llm.corpus import read_table
from civiclake.llm.repeats import remove_repeats, find_repeat_groups
from civiclake.llm.suffix_array import DIVERSE, find_maximal_repeats, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_repeats(rows, min_length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for pos in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[pos : pos + min_length], doc_id)
    expected = []
    for doc_id, text in rows:
        spans = []
        for pos in range(0 if doc_id is None else len(text) - min_length + 1):
            if first_doc_ids[text[pos : pos + min_length]] < doc_id:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + min_length))
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        expected.append(
            (
                doc_id,
                len(text),
                b"".join(
                    map(text.__getitem__, map(slice, boundaries[::2], boundaries[1::2]))
                ),
                spans,
            )
        )
    return expected


def build_corpus():
    rng = random.Random(4)
    passages = [generate_text(rng, num_words) for num_words in (6, 8, 9, 12, 60)]
    long_text = generate_text(rng, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "b " + "ab " * 30,
        long_text,
        replace_random_words(rng, long_text, 40),
    ]
    for _ in range(150):
        parts = [
            rng.choice(
                [
                    generate_text(rng, 5),
                    replace_random_words(rng, rng.choice(passages), rng.randint(0, 1)),
                ]
            )
            for _ in range(4)
        ]
        texts.append(rng.choice(["", " "]).join(parts))
    # A two-letter alphabet produces incidental repeats with arbitrary overlaps.
    blocks = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(4)]
    texts += ["".join(rng.choices(blocks, k=20)) for _ in range(30)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[40],
        (rows[50][0], texts[51]),
        (None, passages[4]),
        (2**63 - 1, passages[4]),
    ]


@given(st.text("abc", max_size=25).map(str.encode))
def test_finds_every_maximal_repeat_with_all_occurrences(text):
    suffix_array, lcp = build_suffix_array([text[pos:] for pos in range(len(text))])
    preceding_bytes = [text[pos - 1] if pos else DIVERSE for pos in suffix_array]
    actual = {
        (length, frozenset(suffix_array[start:end]))
        for length, start, end in find_maximal_repeats(lcp, preceding_bytes, 2)
    }
    expected = set()
    for substring in {
        text[start:end]
        for start in range(len(text))
        for end in range(start + 2, len(text) + 1)
    }:
        positions = [pos for pos in range(len(text)) if text.startswith(substring, pos)]
        if all(
            len(
                {
                    text[pos + offset :][:1] if pos + offset >= 0 else b""
                    for pos in positions
                }
            )
            > 1
            for offset in (-1, len(substring))
        ):
            expected.add((len(substring), frozenset(positions)))
    assert actual == expected


@pytest.mark.parametrize(
    ("length", "crowd"), [(50, 10**6), (50, 8), (8, 30), (21, 100)]
)
def test_repeat_removal_matches_brute_force(spark, length, crowd):
    rows = build_corpus()
    deduped_df = remove_repeats(
        documents(spark, rows, "kept"), length, crowd=crowd, bucket_bytes=40_000
    )
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "n_bytes", "kept", "removed"),
        brute_force_repeats(rows, length),
    )
    assert preserves_conflicting_columns(deduped_df)


def test_duplicate_rows_across_buckets_do_not_self_match(spark):
    rng = random.Random(22)
    first_passage = generate_text(rng, 20)
    second_passage = generate_text(rng, 20)
    rows = [
        (1, first_passage),
        *[(2, f"{second_passage} {first_passage}")] * 200,
        (3, second_passage),
        *[(None, second_passage)] * 200,
    ]
    deduped_df = remove_repeats(documents(spark, rows, "identity"), bucket_bytes=4_000)
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "n_bytes", "kept", "removed"),
        brute_force_repeats(rows, 50),
    )
    assert preserves_conflicting_columns(deduped_df)


def test_sample_matches_brute_force(spark, samples):
    docs_df = read_table(spark, str(samples / "sf0.01"), "documents")
    actual = collect_sorted_rows(
        remove_repeats(docs_df), "doc_id", "n_bytes", "kept", "removed"
    )
    assert_same_rows(
        actual, brute_force_repeats(collect_sorted_rows(docs_df, "doc_id", "text"), 50)
    )


def test_shared_passage_forms_one_group_with_all_occurrences(spark):
    passage = generate_text(random.Random(5), 40)
    rows = [
        (doc_id, f"{'.' * doc_id}{doc_id}{passage}{doc_id}") for doc_id in range(1, 6)
    ]
    groups_df = find_repeat_groups(documents(spark, rows), bucket_bytes=300)
    expected = [
        (len(passage.encode()), 5, 1, doc_id, doc_id + 1) for doc_id in range(1, 6)
    ]
    assert collect_sorted_rows(groups_df.drop("repeat_id")) == expected
    assert groups_df.select("repeat_id").distinct().count() == 1


def test_whole_characters_option_respects_utf8_boundaries(spark):
    # The two accented letters share their first UTF-8 byte.
    rows = [(1, "x" * 60 + "é."), (2, "x" * 60 + "è!")]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows)), "doc_id", "kept"
    )[1] == (2, b"\xa8!")
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows), whole_characters=True), "doc_id", "kept"
    )[1] == (2, b"!")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_null_or_empty_input(spark, rows):
    deduped_df = remove_repeats(documents(spark, rows), whole_characters=True)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_bytes", "kept", "removed"
    ) == brute_force_repeats(rows, 50)
