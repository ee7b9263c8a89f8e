"""Tests for questionnaire answers and filter tables."""

import random

import pytest

from civiclake.plans.forms.answers import (
    answers_by_filter,
    answers_concat,
    questionnaire_checks,
)
from civiclake.plans.forms.filters import NO_ANSWERS_REASON, questionnaire_filters
from civiclake.plans.forms.unlisted import unlisted_questionnaires
from tests.support import collect_sorted_rows

LONG_TITLE = "Qu'en pensez-vous, `Élue` du Quartier 🌍 Nord-Est ?"
LONG_COLUMN = "1._qu_en_pensez-vous,_`élue`_du_quartier"


@pytest.fixture
def answer(landing):
    def add_answers(
        *rows: tuple, client="north", question_type="single_option"
    ) -> None:
        columns = ("session_token", "position", "answer_id", "question_title", "answer")
        answers = [dict(zip(columns, row, strict=True)) for row in rows]
        landing.add(
            "form_answers",
            answers,
            client=client,
            questionnaire_id=1,
            question_type=question_type,
        )

    return add_answers


def get_filters_table(warehouse, client: str):
    return (
        warehouse.section("forms")
        .section(f"client={client}")
        .table("questionnaire_1_filters")
    )


def test_answers_are_concatenated_in_entry_order(spark, landing, answer):
    answer(
        ("s", 1, 9, "Late", "last"),
        ("s", 1, 2, "B", "é"),
        ("s", 1, 2, "A", "z"),
        ("s", 1, 2, "A", "z"),
        ("s", 1, 1, None, ""),
    )
    answer(
        ("s", 2, 1, None, None),
        (None, 1, 1, "Q", "no session"),
        ("s", None, 1, "Q", "no position"),
    )
    assert [
        row[3:] for row in collect_sorted_rows(answers_concat(spark, landing.path))
    ] == [
        (1, "A", " z z é last", 5),
        (2, None, None, 0),
    ]


def test_answers_concat_handles_skewed_groups(spark, landing, answer, monkeypatch):
    monkeypatch.setattr("civiclake.plans.forms.answers.ANSWERS_PER_RUN", 20)
    rng = random.Random(3)
    rows = [
        (rng.randrange(60), rng.choice(["a", "a !", "", "é", None])) for _ in range(900)
    ]
    answer(
        *[
            ("crowded", 1, answer_id, f"Title {answer_id}", text)
            for answer_id, text in rows
        ],
        ("quiet", 1, 1, "Q", "only"),
    )
    texts = [text for _, text in sorted(pair for pair in rows if pair[1] is not None)]

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert [
        row[2:] for row in collect_sorted_rows(answers_concat(session, landing.path))
    ] == [
        ("crowded", 1, "Title 0", " ".join(texts), len(texts)),
        ("quiet", 1, "Q", "only", 1),
    ]


def test_filter_tables_derive_pivot_columns_from_data(
    spark, landing, warehouse, answer
):
    landing.add("tenants", [{"client": "north", "questionnaire_ids": [1, 2]}])
    answer(
        ("s", 1, 1, LONG_TITLE, "Oui"),
        ("s", 1, 2, "Edited", "Non"),
        ("t", 10, 3, "Z", "NaN"),
        ("t", 2, 4, "A", None),
    )
    answer(("u", 3, 5, "Free text", "ignored"), question_type="long_answer")
    get_filters_table(warehouse, "north").write(spark.range(1))

    cells_df = questionnaire_filters(spark, landing.path, warehouse.root)
    wide_df = get_filters_table(warehouse, "north").read()
    assert wide_df.columns == ["session_token", LONG_COLUMN, "10._z", "2._a"]
    assert collect_sorted_rows(wide_df) == [
        ("s", "Oui Non", None, None),
        ("t", None, "NaN", None),
    ]
    assert collect_sorted_rows(
        cells_df.filter("session_token = 't'"), "column_number", "answer"
    ) == [(1, None), (2, "NaN"), (3, None)]
    assert collect_sorted_rows(warehouse.table("failed_questionnaires").read()) == [
        ("north", 2, NO_ANSWERS_REASON)
    ]


def test_filter_tables_are_built_only_for_selected_tenant(
    spark, landing, warehouse, answer
):
    landing.add(
        "tenants", [{"client": "north"}, {"client": "south"}], questionnaire_ids=[1]
    )
    answer(("s", 1, 1, "Q", "yes"))
    answer((None, 1, 1, "Q", "cannot be placed"), client="south")
    assert questionnaire_filters(
        spark, landing.path, warehouse.root, tenant="south"
    ).isEmpty()
    assert get_filters_table(warehouse, "south").read().columns == ["session_token"]
    assert not get_filters_table(warehouse, "north").exists()
    with pytest.raises(ValueError, match="not a registered tenant"):
        questionnaire_filters(spark, landing.path, tenant="east")


def test_checks_detect_duplicates_and_retitled_questions(spark, landing, answer):
    landing.add(
        "tenants",
        [
            {"client": "north", "questionnaire_ids": [1, 2, 2, None]},
            {"client": "south"},
        ],
    )
    answer(
        ("s", 1, 1, "Q", "a"),
        ("s", 1, 1, "Q", "a"),
        ("t", 1, 2, "q", "a"),
        ("u", 1, 3, None, "a"),
        (None, 2, 4, "R", "a"),
    )
    assert collect_sorted_rows(questionnaire_checks(spark, landing.path)) == [
        ("north", 1, "repeats", 5, 2, 2, 1, 1),
        ("north", 2, "empty", 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("choices_per_shard", [2, 1000])
def test_crosstab_counts_distinct_sessions(
    spark, landing, answer, monkeypatch, choices_per_shard
):
    monkeypatch.setattr(
        "civiclake.plans.forms.answers.CHOICES_PER_SHARD", choices_per_shard
    )
    answer(
        ("s", 1, 1, "Q", "yes"),
        ("s", 1, 1, "Q", "yes"),
        ("t", 1, 2, "Q", "yes"),
        ("t", 2, 3, "R", "bus"),
    )
    answer(
        ("s", 2, 4, "R", "bus"),
        ("s", 2, 4, "R", "bike"),
        ("t", 2, 3, "R", "bus"),
        question_type="multiple_option",
    )
    assert [
        row[2:] for row in collect_sorted_rows(answers_by_filter(spark, landing.path))
    ] == [
        (1, "yes", 2, "bike", 1),
        (1, "yes", 2, "bus", 2),
        (2, "bus", 1, "yes", 1),
    ]


def test_crosstab_avoids_join_explosion_within_a_question(spark, landing, answer):
    answer(
        *[("script", 1, n, "Q", str(n)) for n in range(100_000)],
        ("script", 2, 0, "R", "x"),
    )
    answer(("person", 1, 0, "Q", "0"), ("person", 2, 0, "R", "x"))
    assert collect_sorted_rows(
        answers_by_filter(spark, landing.path).groupBy("sessions").count()
    ) == [(1, 199_998), (2, 2)]


def test_unlisted_questionnaires_are_detected_per_tenant(spark, landing, answer):
    landing.add(
        "tenants", [{"client": "north", "questionnaire_ids": [1]}, {"client": "south"}]
    )
    landing.add(
        "platform_records",
        [{"client": "north", "kind": "form", "id": 1, "title": "Parks"}],
    )
    for client in ("north", "south", "unregistered"):
        answer(
            ("s", 1, 1, "Q", "a"),
            ("s", 2, 2, "R", "a"),
            (None, None, 3, "Q", "a"),
            client=client,
        )
    unlisted_df = unlisted_questionnaires(
        spark, landing.path, questionnaire_ids='{"south": [1, 1, null]}'
    )
    assert collect_sorted_rows(unlisted_df) == [("north", 1, "Parks", 1, 2)]
