"""Logistic regression classifier for spam accounts, trained on moderators' labels.

Features use only the account's own attributes. The external detector's score, the report timestamp
and the blocked flag all derive from moderation and would cause label leakage.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.skew import spread
from civiclake.scratch import checkpoint
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, verify_sources

log = logging.getLogger(__name__)

# Labelled accounts created on or after this date are held out, since the model must generalise to later sign-ups.
TEST_START_DATE = date(2025, 1, 1)

# All features are categorical, and missing values form their own category.
FEATURE_EXPRESSIONS = {
    "confirmed": "confirmed",
    "managed": "managed",
    "admin": "admin",
    "sign_ins": "floor(log2(greatest(sign_in_count, 0) + 1L) * 1.5)",
    "days_active": "floor(log(4, greatest(datediff(current_sign_in_at, created_at), 0) + 1))",
    "gave_birth_date": "date_of_birth IS NOT NULL",
    "gave_gender": "gender != ''",
    "gave_name": "trim(name) != ''",
    "has_link": "contains(extended_data, '://')",
    "email_domain": "lower(trim(substring_index(email, '@', -1)))",
}
NUM_HASH_FEATURES = 1 << 14
SCORE_DIGITS = 6


def extract_account_features(
    accounts: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Return each account's features, ``label`` and ``split`` (train, test or unlabelled)."""
    is_test_period = f"date(created_at) >= date '{test_from}'"
    split_expr = f"CASE WHEN spam IS NULL THEN 'unlabelled' WHEN {is_test_period} THEN 'test' ELSE 'train' END"
    return accounts.selectExpr(
        "client",
        "id",
        f"{split_expr} AS split",
        "double(spam) AS label",
        *[
            f"coalesce(string({expr}), 'missing') AS {name}"
            for name, expr in FEATURE_EXPRESSIONS.items()
        ],
    )


def train(features: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the training split.

    Accounts with identical features and label are aggregated into one weighted row, so each optimiser
    iteration reads far fewer rows than there are accounts. One synthetic row per label, with null
    features, keeps the fit well-defined when there is no labelled data yet.
    """
    weighted_examples = (
        features.filter("split = 'train'")
        .groupBy("label", *FEATURE_EXPRESSIONS)
        .agg(F.expr("count(*) AS weight"))
    )
    prior = features.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    examples = checkpoint(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )
    return LogisticRegression(weightCol="weight", regParam=0.05, tol=1e-4).fit(
        _with_hashed_features(examples)
    )


def score(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Predict each account's spam probability."""
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DIGITS)
    return model.transform(_with_hashed_features(features)).select(
        "client", "id", "split", "label", probability.alias("score")
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row of test set metrics: class counts, area under the ROC curve and Brier score.

    The ranking window runs over the distinct scores, which rounding limits to about a million.
    """
    negatives_below_expr = (
        "sum(genuine) OVER (PARTITION BY split ORDER BY score) - genuine / 2"
    )
    return (
        scores.filter("split = 'test'")
        .groupBy("split", "score")
        .agg(
            F.expr("count_if(label = 1) AS spam"),
            F.expr("count_if(label = 0) AS genuine"),
        )
        .withColumn("genuine_below", F.expr(negatives_below_expr))
        .selectExpr(
            "coalesce(sum(spam), 0) AS spam_accounts",
            "coalesce(sum(genuine), 0) AS genuine_accounts",
            "try_divide(sum(spam * genuine_below), double(sum(spam)) * sum(genuine)) AS area_under_roc",
            "sum(spam * pow(1 - score, 2) + genuine * pow(score, 2)) / sum(spam + genuine) AS brier_score",
        )
    )


def spam_account_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    retrain: bool = True,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Write every account's score to ``spam_scores`` and the test set metrics to ``spam_model_quality``.

    The model is trained and saved as ``spam_model``. If ``retrain`` is false, the saved model is loaded instead.
    """
    verify_sources(spark, source_dir, "platform_users")
    warehouse = Warehouse(spark, output_dir)
    features = extract_account_features(
        read_source(spark, source_dir, "platform_users"), test_from
    )
    if retrain:
        model = train(features)
        model.write().overwrite().save(warehouse.path("spam_model"))
    else:
        model = LogisticRegressionModel.load(warehouse.path("spam_model"))

    scores = warehouse.publish("spam_scores", score(spread(features, "id"), model))
    log.info(
        "on held-out accounts: %s",
        warehouse.publish("spam_model_quality", quality(scores)).first().asDict(),
    )
    return scores.drop("label")


def _with_hashed_features(features: DataFrame) -> DataFrame:
    """Add the hashed feature vector. Hashing needs no vocabulary, however many e-mail domains there are."""
    return FeatureHasher(
        inputCols=list(FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    ).transform(features)
