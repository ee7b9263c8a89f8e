"""Tests for the rule ensemble and the quality classifier."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.llm import queries
from civiclake.llm.corpus import read_table
from civiclake.llm.quality import (
    STATISTICS,
    fit_quality_rules,
    score_quality,
    compute_text_statistics,
)
from civiclake.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from civiclake.operators.bounded import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
)
from tests.support import collect_sorted_rows


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(1)
    design_matrix = np.column_stack([np.ones(3000, bool), rng.random((3000, 20)) < 0.4])
    targets = (
        rng.random(3000)
        < 1 / (1 + np.exp(1 - 2.0 * design_matrix[:, 1] + 1.5 * design_matrix[:, 2]))
    ).astype(int)
    weights = fit_lasso_logistic(design_matrix, targets, penalty=0.02)
    gradient = (
        (targets - 1 / (1 + np.exp(-(design_matrix @ weights)))) @ design_matrix / 3000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, 0.02, -0.02], abs=1e-4)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_compiled_rules_recover_an_interaction_from_noisy_labels(spark):
    rng = np.random.default_rng(2)
    features = rng.random((3000, 3))
    true_labels = (features[:, 0] > 0.5) & (features[:, 1] < 0.6)
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.1)).astype(int)
    model = fit_rule_ensemble(
        dict(zip("xyz", features[:2000].T, strict=True)),
        noisy_labels[:2000],
        penalty=5e-3,
    )
    held_out_df = create_literal_df(
        spark, features[2000:].tolist(), "x double, y double, z double"
    )
    predicted = [
        row[0]
        for row in held_out_df.select(model.probability(F.struct("*")) >= 0.5).collect()
    ]
    assert np.mean(predicted == true_labels[2000:]) > 0.97
    assert (
        len(model.weights) < 40 and len(max(model.weights, key=model.weights.get)) > 1
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, [(1, None), (2, "Ab ab ab ab.\n1234# ab ab ab")])
    (_, null_stats), (_, text_stats) = collect_sorted_rows(
        docs_df.select("doc_id", compute_text_statistics("text"))
    )
    assert null_stats.asDict() == dict.fromkeys(STATISTICS, 0)
    assert list(text_stats) == pytest.approx(
        [
            14 / 27,
            1 / 27,
            4 / 27,
            1 / 27,
            1 / 27,
            1 / 27,
            8,
            20 / 8,
            7 / 8,
            6 / 8,
            5 / 8,
            1 / 8,
        ]
    )


def test_scores_edge_case_rows_and_reports_reasons_only_for_rejections(spark):
    rng = random.Random(9)
    # Simulate low-quality documents by inserting symbols into prose.
    rows = [
        (doc_id, generate_text(rng, 40).replace(" ", " " if doc_id % 2 else "$$ "))
        for doc_id in range(80)
    ]
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 100_000)], 100),
        rows[1],
        (None, rows[1][1]),
    ]
    docs_df = documents(spark, rows, "score", "quality")
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    scored_df = score_quality(
        docs_df,
        fit_quality_rules(docs_df, labels(spark, label_rows), max_training_rows=40),
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "score", "predicted", "objection")
    assert len(actual) == len(rows) and preserves_conflicting_columns(scored_df)
    assert all(
        0 <= score <= 1 and (score >= 0.5) == predicted
        for _, score, predicted, _ in actual
    )
    assert all(
        predicted == doc_id % 2
        for doc_id, _, predicted, _ in actual
        if doc_id in range(80)
    )
    assert all(
        rejection_reason is None
        for _, _, predicted, rejection_reason in actual
        if predicted
    )
    assert (
        get_physical_plan(scored_df.filter("predicted = 1")).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    ("known", "predicted"), [([], 1), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_label_classes(
    spark, known, predicted
):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    assert (
        collect_sorted_rows(
            score_quality(docs_df, fit_quality_rules(docs_df, labels(spark, known))),
            "predicted",
        )
        == [(predicted,)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        collect_sorted_rows(
            score_quality(docs_df, fit_quality_rules(docs_df, labels(spark, [(1, 1)])))
        )
        == []
    )


def test_held_out_accuracy_on_the_sample(spark, samples):
    source_dir = str(samples / "sf0.01")
    held_out_df = (
        queries.quality_scores(spark, source_dir)
        .filter("held_out")
        .join(read_table(spark, source_dir, "labels"), "doc_id")
    )
    (_, low_quality_recall), (_, high_quality_recall) = collect_sorted_rows(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(predicted = quality))"))
    )
    assert low_quality_recall >= 0.9 and high_quality_recall >= 0.98
