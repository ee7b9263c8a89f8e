"""Tests for the spam model and moderation metrics."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.plans.moderation.overview import moderation_overview
from civiclake.plans.moderation.spam_model import spam_account_model
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def trained(spark, samples, tmp_path_factory):
    source_dir = str(samples / "sf0.01")
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("spam")))
    return (
        source_dir,
        warehouse,
        collect_sorted_rows(spam_account_model(spark, source_dir, warehouse.root)),
    )


def test_holdout_auc_meets_threshold_and_matches_quality_report(spark, trained):
    source_dir, warehouse, scores = trained
    labels = {
        (row.client, row.id): row.spam
        for row in read_source(spark, source_dir, "platform_users").collect()
    }
    spam, non_spam = (
        np.array(
            [
                score
                for client, id_, split, score in scores
                if split == "test" and labels[client, id_] is label
            ]
        )
        for label in (True, False)
    )
    auc = (np.sign(spam[:, None] - non_spam).mean() + 1) / 2
    assert len(scores) == len(labels)
    assert auc >= 0.8
    assert warehouse.table("spam_model_quality").read().first()[:3] == pytest.approx(
        (len(spam), len(non_spam), auc)
    )


def test_holdout_labels_and_moderation_results_do_not_leak_into_scores(
    spark, trained, tmp_path
):
    source_dir, _, scores = trained
    modified_df = read_source(spark, source_dir, "platform_users").withColumns(
        {
            "spam": F.expr("if(year(created_at) >= 2025, NOT spam, spam)"),
            "blocked": F.lit(True),
            "spam_probability": F.lit(0.5),
            "spam_reported_at": F.col("created_at"),
        }
    )
    modified_df.repartition(5).write.parquet(str(tmp_path / "platform_users.parquet"))
    assert collect_sorted_rows(spam_account_model(spark, str(tmp_path))) == scores


def test_saved_model_scores_without_retraining(spark, trained, tmp_path):
    source_dir, warehouse, scores = trained
    unlabelled_df = read_source(spark, source_dir, "platform_users").withColumn(
        "spam", F.lit(None).cast("boolean")
    )
    unlabelled_df.write.parquet(str(tmp_path / "platform_users.parquet"))
    rescored_df = spam_account_model(
        spark, str(tmp_path), warehouse.root, retrain=False
    )
    assert collect_sorted_rows(rescored_df) == [
        (client, id_, "unlabelled", score) for client, id_, _, score in scores
    ]


def test_scores_blank_accounts_without_labels(spark, landing):
    landing.add(
        "platform_users", [{"id": 1}, {"id": 2, "sign_in_count": -5}], client="north"
    )
    assert (
        collect_sorted_rows(spam_account_model(spark, landing.path), "split", "score")
        == [("unlabelled", 0.5)] * 2
    )


def test_median_delay_counts_only_spam_reported_after_sign_up(spark, landing):
    created_at = datetime(2025, 3, 9)
    delays = [(True, 179), (True, 600), (True, -1), (False, 1), (None, 1)]
    accounts = [
        {
            "id": n,
            "spam": is_spam,
            "spam_reported_at": created_at + timedelta(minutes=delay_minutes),
        }
        for n, (is_spam, delay_minutes) in enumerate(delays)
    ]
    landing.add("platform_users", accounts, client="north", created_at=created_at)
    assert collect_sorted_rows(moderation_overview(spark, landing.path))[0][2:] == (
        5,
        1,
        3,
        3,
        None,
        2,
    )
