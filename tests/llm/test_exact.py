"""Tests for counting quotient filters and exact deduplication."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import duckdb_sql, exact, queries
from civiclake.llm.quotient_filter import CountingQuotientFilter, merge_entries
from civiclake.operators.bounded import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    fetch_sql_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


@settings(deadline=None)
@given(st.data(), st.integers(1, 62))
def test_filters_of_any_size_merge_losslessly(data, bits):
    count_map_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 10**12),
        min_size=1,
    )
    count_maps = data.draw(st.lists(count_map_strategy, min_size=1, max_size=4))
    serialised = [
        CountingQuotientFilter.build(
            *np.array(sorted(counts.items())).T, bits
        ).to_bytes()
        for counts in count_maps
    ]
    merged = merge_entries(map(CountingQuotientFilter.from_bytes, serialised))
    assert list(zip(*merged, strict=True)) == sorted(
        sum(map(Counter, count_maps), Counter()).items()
    )


def test_multi_pass_merge_finds_duplicate_fingerprints(spark):
    values = random.Random(1).choices(range(2**12), k=2000)
    df = create_literal_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    ).repartition(7)
    expected = sorted((value,) for value, count in Counter(values).items() if count > 1)
    assert (
        collect_sorted_rows(
            exact.find_duplicate_fingerprints(df, bits=12, fan_out_bits=2)
        )
        == expected
    )


@pytest.mark.parametrize(("bits", "broadcast_up_to"), [(48, 1000), (3, 0)])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, monkeypatch, bits, broadcast_up_to
):
    monkeypatch.setattr(exact, "MAX_BROADCAST_FINGERPRINTS", broadcast_up_to)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "x ",
        "y" * 500_000,
        *[generate_text(rng, 6) for _ in range(40)],
    ]
    rows = list(enumerate([*texts, *rng.choices(texts, k=60), *["hot"] * 80]))
    rows += [
        rows[-1],
        rows[-1],
        (5, "another text"),
        (None, "x"),
        (None, "nameless"),
        (None, "nameless"),
    ]
    expected = []
    for text in {text or "" for _, text in rows}:
        ids = sorted(
            (doc_id for doc_id, doc_text in rows if (doc_text or "") == text),
            key=lambda x: -1 if x is None else x,
        )
        expected += [
            (doc_id, ids[-1], len(ids), rank == len(ids))
            for rank, doc_id in enumerate(ids, 1)
        ]
    marked_df = exact.mark_exact_duplicates(
        documents(spark, rows, "kept", "keep_id"), bits
    )
    assert_same_rows(
        collect_sorted_rows(marked_df, "doc_id", "keep_id", "group_size", "kept"),
        expected,
    )
    assert preserves_conflicting_columns(marked_df)


def test_empty_input_returns_no_rows(spark):
    assert exact.mark_exact_duplicates(documents(spark, [])).count() == 0


def test_sample_matches_sql(spark, samples):
    actual = collect_sorted_rows(
        queries.exact_duplicates(spark, str(samples / "sf0.01"))
    )
    assert_same_rows(
        actual, fetch_sql_rows(duckdb_sql.EXACT_DUPLICATES, samples / "sf0.01")
    )
