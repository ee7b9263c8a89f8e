"""Queries over questionnaire answers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.bounded import collect_metadata, create_literal_df
from civiclake.operators.columns import union_all
from civiclake.operators.skew import find_hot_keys, salted_join
from civiclake.scratch import checkpoint
from civiclake.sources.landing import read_source

QUESTIONNAIRE_KEYS = ["client", "questionnaire_id"]
SESSION_KEYS = [*QUESTIONNAIRE_KEYS, "session_token"]

# An answer can only be pivoted into a filter table if these columns are non-null.
HAS_PIVOT_KEYS = (
    "session_token IS NOT NULL AND position IS NOT NULL AND question_title IS NOT NULL"
)

# Skew thresholds: a cell or session, respectively, with more answers than this is split across tasks.
ANSWERS_PER_RUN = 10_000
CHOICES_PER_SHARD = 1_000

# session_token comes first because Spark sorts groups fastest when the leading key has high cardinality.
_CELL_KEYS = ["session_token", "position", *QUESTIONNAIRE_KEYS]
_FILTER_KEYS = ["filter_position", "filter_answer"]
_IS_OTHER_QUESTION = "position != filter_position"


def get_configured_questionnaires(tenants: DataFrame) -> DataFrame:
    """Return the distinct questionnaires configured for each tenant in the registry."""
    return tenants.selectExpr(
        "client",
        "explode(array_distinct(array_compact(questionnaire_ids))) AS questionnaire_id",
    )


def filter_single_choice_answers(
    answers: DataFrame, questionnaires: DataFrame
) -> DataFrame:
    """Return the answers to the single-choice questions of the given questionnaires.

    The registry lists few questionnaires, so their clients and ids are collected and used as literals
    to enable predicate pushdown on the answers scan.
    """
    key_rows = collect_metadata(
        questionnaires.select(*QUESTIONNAIRE_KEYS), "configured questionnaires"
    )
    clients, ids = ({row[name] for row in key_rows} for name in QUESTIONNAIRE_KEYS)
    keys_df = create_literal_df(
        answers.sparkSession, key_rows, "client string, questionnaire_id bigint"
    )
    return (
        answers.filter("question_type = 'single_option'")
        .filter(F.col("client").isin(*clients) & F.col("questionnaire_id").isin(*ids))
        .join(keys_df, QUESTIONNAIRE_KEYS, "left_semi")
    )


def concat_answers(answers: DataFrame) -> DataFrame:
    """Concatenate the answers per session and question in entry order, keeping the first question title.

    Hot keys are range-partitioned, then sorted and concatenated in parallel, so the final aggregation
    only has to merge a few partial strings for each of them.
    """
    fragments = answers.filter(
        "session_token IS NOT NULL AND position IS NOT NULL"
    ).selectExpr(
        *_CELL_KEYS,
        "answer_id AS place",
        "answer",
        "bigint(answer IS NOT NULL) AS answers",
        "if(question_title IS NULL, null, struct(answer_id, question_title)) AS title",
    )
    if hot_keys := find_hot_keys(fragments, _CELL_KEYS, ANSWERS_PER_RUN):
        is_hot_key = F.xxhash64(*_CELL_KEYS).isin(*hot_keys)
        fragments = fragments.filter(~is_hot_key).unionByName(
            _concat_by_range(fragments.filter(is_hot_key))
        )
    return (
        fragments.groupBy(*_CELL_KEYS)
        .agg(_ordered_listagg("answer"), *_cell_aggregates())
        .select(*SESSION_KEYS, "position", "title.question_title", "answer", "answers")
    )


def answers_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one concatenated answer per session and question, for all questionnaires."""
    return concat_answers(read_source(spark, source_dir, "form_answers"))


def answers_by_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the sessions for each pair of a single-choice answer and a choice from another question.

    Answers are deduplicated per session before the join, so each joined row counts as one session and
    can be aggregated map-side. Skewed sessions with implausibly many answers are split across tasks.
    """
    answers = (
        read_source(spark, source_dir, "form_answers")
        .filter("question_type IN ('single_option', 'multiple_option')")
        .dropna(subset=[*SESSION_KEYS, "position", "answer"])
    )
    hot_keys = find_hot_keys(answers, SESSION_KEYS, CHOICES_PER_SHARD)
    is_hot_key = F.xxhash64(*SESSION_KEYS).isin(*hot_keys)
    # Repartition the non-skewed sessions so that deduplication and the join share one shuffle.
    filters, choices = _get_filters_and_choices(
        answers.filter(~is_hot_key).repartition(*SESSION_KEYS)
    )
    combinations = filters.join(choices, SESSION_KEYS).filter(_IS_OTHER_QUESTION)
    if hot_keys:
        combinations = combinations.unionByName(
            _join_skewed_sessions(answers.filter(is_hot_key), hot_keys)
        )
    return combinations.groupBy(
        *QUESTIONNAIRE_KEYS, *_FILTER_KEYS, "position", "answer"
    ).agg(F.expr("count(*) AS sessions"))


def questionnaire_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each configured questionnaire is empty, or has duplicate cells or inconsistent question titles."""
    questionnaires = get_configured_questionnaires(
        read_source(spark, source_dir, "tenants")
    )
    answers = filter_single_choice_answers(
        read_source(spark, source_dir, "form_answers"), questionnaires
    )
    # Count rows per cell, session and question in one pass. Rows missing a pivot key get a null session and question.
    grouped_counts = (
        answers.selectExpr(
            *QUESTIONNAIRE_KEYS,
            "question_title",
            f"if({HAS_PIVOT_KEYS}, session_token, null) AS session",
            f"if({HAS_PIVOT_KEYS}, position, null) AS question",
        )
        .groupingSets(
            [
                [*QUESTIONNAIRE_KEYS, *level]
                for level in (["session", "question"], ["session"], ["question"])
            ],
            *QUESTIONNAIRE_KEYS,
            "session",
            "question",
        )
        .agg(
            F.expr("array('cell', 'session', 'question')[int(grouping_id())] AS level"),
            F.expr("count(*) AS answers"),
            F.expr("min(question_title) != max(question_title) AS retitled"),
        )
    )
    count_exprs = {
        "answer_rows": "coalesce(sum(answers) FILTER (WHERE level = 'question'), 0)",
        "unusable_rows": "coalesce(sum(answers) FILTER (WHERE level = 'question' AND question IS NULL), 0)",
        "sessions": "count(session) FILTER (WHERE level = 'session')",
        "repeated_cells": "count(session) FILTER (WHERE level = 'cell' AND answers > 1)",
        "retitled_questions": "count(question) FILTER (WHERE level = 'question' AND retitled)",
    }
    status_expr = "CASE WHEN answer_rows = 0 THEN 'empty' WHEN repeated_cells > 0 THEN 'repeats' ELSE 'ok' END"
    return (
        union_all([grouped_counts, questionnaires])
        .groupBy(*QUESTIONNAIRE_KEYS)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()])
        .selectExpr(*QUESTIONNAIRE_KEYS, f"{status_expr} AS status", *count_exprs)
    )


def _get_filters_and_choices(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each session's distinct single-choice answers, and its distinct choices of either kind."""
    filters = answers.filter("question_type = 'single_option'").selectExpr(
        *SESSION_KEYS, "position AS filter_position", "answer AS filter_answer"
    )
    return filters.distinct(), answers.select(*_CELL_KEYS, "answer").distinct()


def _join_skewed_sessions(answers: DataFrame, hot_keys: dict[int, int]) -> DataFrame:
    """Join filters to choices for skewed sessions, using salted joins.

    Filters are joined to the other questions first, then to those questions' choices. This avoids
    self-joining the many answers that a script may have submitted for a single question.
    """
    filters, choices = _get_filters_and_choices(answers)
    questions = choices.select(*_CELL_KEYS).distinct()
    pairs = checkpoint(
        salted_join(
            filters, questions, SESSION_KEYS, _FILTER_KEYS, "inner", hot_keys
        ).filter(_IS_OTHER_QUESTION)
    )
    return salted_join(
        pairs,
        choices,
        _CELL_KEYS,
        _FILTER_KEYS,
        "inner",
        find_hot_keys(pairs, _CELL_KEYS, CHOICES_PER_SHARD),
    )


def _concat_by_range(fragments: DataFrame) -> DataFrame:
    """Pre-aggregate fragments to one row per cell and range partition, with the partition id as the sort key.

    Duplicate answers are collapsed into a count first, since range partitioning cannot split equal keys.
    """
    return (
        fragments.groupBy(*_CELL_KEYS, "place", "answer")
        .agg(*_cell_aggregates())
        .repartitionByRange(*_CELL_KEYS, "place", "answer")
        .withColumn("run", F.spark_partition_id())
        .groupBy(*_CELL_KEYS, "run")
        .agg(
            _ordered_listagg("repeat(answer || ' ', answers - 1) || answer"),
            *_cell_aggregates(),
        )
        .withColumnRenamed("run", "place")
    )


def _ordered_listagg(value_expr: str) -> Column:
    return F.expr(
        f"listagg({value_expr}, ' ') WITHIN GROUP (ORDER BY place, answer) AS answer"
    )


def _cell_aggregates() -> list[Column]:
    return [F.expr("sum(answers) AS answers"), F.expr("min(title) AS title")]
