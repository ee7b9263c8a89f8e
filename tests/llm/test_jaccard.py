"""Tests for the size-aware Jaccard join and connected components against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from civiclake.llm import duckdb_sql, queries
from civiclake.llm.components import connected_components
from civiclake.llm.jaccard import (
    JoinSettings,
    choose_size_boundary,
    mark_near_duplicates,
    find_similar_pairs,
)
from civiclake.operators.bounded import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    fetch_sql_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_jaccard_matches(rows, width, threshold):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for words in tokenized_docs
    ]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if shingle_sets[left] and len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold * len(shingle_sets[left] | shingle_sets[right]):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        for members in components
    ]
    return [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    ]


def build_corpus():
    rng = random.Random(3)
    header = generate_text(rng, 25)
    hot_text = generate_text(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X\n",
        "two words",
        "ab ab ab ab ab",
        generate_text(rng, 30_000),
    ]
    texts += [
        replace_random_words(rng, texts[-1], 200),
        *[replace_random_words(rng, hot_text, rng.randint(0, 4)) for _ in range(170)],
    ]
    for _ in range(45):
        texts.append(
            f"{header} " * rng.randint(0, 1)
            + generate_text(rng, rng.choice([3, 6, 9, 14, 40, 90]))
        )
        for _ in range(rng.randint(0, 3)):
            texts.append(
                rng.choice(
                    [
                        replace_random_words(rng, texts[-1], 1),
                        f"{texts[-1]} {generate_text(rng, 1)}",
                    ]
                )
            )
    # Boundary cases: one pair with a Jaccard similarity of exactly 4/5 and one just below it.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "p q r s t u v",
        "p q r s t u v w",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[30],
        (rows[40][0], "one id and two texts"),
        (None, hot_text),
        (None, "nameless"),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "settings"),
    [
        (5, "0.8", JoinSettings(bucket_bytes=50_000)),
        (5, "0.8", JoinSettings(boundary=0, crowd=10**6)),
        (5, "0.8", JoinSettings(boundary=30, crowd=10**6)),
        (2, "0.5", JoinSettings(overlap=3, boundary=8)),
    ],
    ids=["by cost", "lists only", "subsets", "other parameters"],
)
def test_near_duplicate_components_match_brute_force(spark, width, threshold, settings):
    rows = build_corpus()
    marked_df = mark_near_duplicates(
        documents(spark, rows, "component_id"), width, float(threshold), settings
    )
    assert_same_rows(
        collect_sorted_rows(marked_df, "doc_id", "n_shingles", "component_id"),
        brute_force_jaccard_matches(rows, width, Fraction(threshold)),
    )
    assert preserves_conflicting_columns(marked_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_null_and_empty_texts_form_singleton_components(spark, rows):
    marked_df = mark_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(marked_df, "doc_id", "n_shingles", "component_id") == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


def test_join_returns_all_similar_pairs_of_distinct_texts(spark):
    shared_prefix = " ".join(map(str, range(20)))
    rows = [
        *((doc_id, f"{shared_prefix} own{doc_id}") for doc_id in range(20)),
        (-1, f"{shared_prefix} own0"),
        (30, "other"),
        (31, None),
    ]
    actual = [
        (*sorted(ids), similarity)
        for *ids, similarity in collect_sorted_rows(
            find_similar_pairs(documents(spark, rows))
        )
    ]
    assert_same_rows(actual, [(*pair, 16 / 18) for pair in combinations(range(20), 2)])


def test_size_boundary_increases_with_posting_list_length():
    def build_histogram(list_length):
        return [(size, 10, 10 * size * list_length) for size in range(2, 100)]

    assert [
        choose_size_boundary(build_histogram(length), overlap=2)
        for length in (0, 2, 20)
    ] == [0, 4, 40]


def test_connected_components_handle_long_chains_and_star_graphs(spark, tmp_path):
    edges = [(node, node + 1) for node in range(150)] + [
        (1200, leaf) for leaf in range(1000, 1200)
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "left bigint, right bigint"), str(tmp_path)
    )
    component_stats_df = components_df.groupBy("component").agg(
        {"node": "min", "*": "count"}
    )
    assert collect_sorted_rows(component_stats_df, "min(node)", "count(1)") == [
        (0, 151),
        (1000, 201),
    ]


def test_sample_matches_sql(spark, samples):
    actual = collect_sorted_rows(
        queries.near_duplicate_classes(spark, str(samples / "sf0.01"))
    )
    assert_same_rows(
        actual, fetch_sql_rows(duckdb_sql.NEAR_DUPLICATE_CLASSES, samples / "sf0.01")
    )
