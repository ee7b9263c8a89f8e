"""Tests for text, date and JSON column expressions."""

import hashlib
import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions import dates, deep_json, text, variants
from civiclake.operators.bounded import create_literal_df


@pytest.fixture
def check(spark):
    """Return a function asserting that an expression on column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(
        expression: Callable[[Column], Column], cases: dict, data_type: str = "string"
    ) -> None:
        df = create_literal_df(spark, [(case,) for case in cases], f"x {data_type}")
        assert dict(df.select("x", expression(F.col("x"))).collect()) == cases

    return assert_cases


def test_strip_trims_unicode_whitespace(check):
    check(
        text.strip,
        {
            "\t a b\xa0\n": "a b",
            "\N{EM SPACE}é\N{IDEOGRAPHIC SPACE}": "é",
            " ": "",
            None: None,
        },
    )


def test_match_key_ignores_case_and_padding_but_not_accents(check):
    check(text.match_key, {" ÉLO@X.example\xa0": "élo@x.example", None: None})


def test_capitalize_uppercases_first_character_and_lowercases_rest(check):
    check(text.capitalize, {"élan_SUD ville": "Élan_sud ville", "": ""})


def test_table_slug_preserves_unicode_letters(check):
    check(
        text.table_slug,
        {
            " Défis d'été -- 2 ": "défis_d_été_2",
            "a__b": "a_b",
            "???": "table",
            None: None,
        },
    )


def test_task_slug_is_ascii(check):
    check(text.task_slug, {"Modération du jour 🌍": "modration_du_jour_"})


def test_bounded_identifier_truncates_only_long_names(check):
    digest = hashlib.sha1(("é" * 64).encode()).hexdigest()[:8]
    check(
        text.bounded_identifier, {"É" * 63: "é" * 63, "É" * 64: "é" * 54 + "_" + digest}
    )


def test_parse_date_accepts_only_iso_format(check):
    invalid_dates = [
        "2025-02-30",
        "2025-2-3",
        "31/01/2025",
        "2025-01-31 ",
        "2025-01-31\n",
        "0000-01-01",
        "False",
        "",
        None,
    ]
    check(
        dates.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_parse_utc_date_applies_the_offset(check):
    check(
        dates.parse_utc_date,
        {
            "2025-03-01T23:20:00-05:00": date(2025, 3, 2),
            "2025-03-01T00:20+0200": date(2025, 2, 28),
            "2025-03-01T23:59:59.999Z": date(2025, 3, 1),
            "2025-03-01 23:00:00": date(2025, 3, 1),
            "2025-03-01": date(2025, 3, 1),
            **dict.fromkeys(
                ["pending", "2025", "now", "2025-13-01T00:00:00Z", "", None]
            ),
        },
    )


def test_from_epoch_seconds_preserves_fractions_and_rejects_out_of_range_years(check):
    cases = {
        1.5: datetime(1970, 1, 1, 0, 0, 1, 500000),
        -1.0: datetime(1969, 12, 31, 23, 59, 59),
        1e15: None,
    }
    check(dates.from_epoch_seconds, cases, "double")


def test_truncate_to_minute_is_unaffected_by_dst(check):
    in_session_dst_gap = datetime(2025, 3, 9, 2, 30, 59, 999)
    check(
        lambda _: dates.truncate_to_minute("x"),
        {in_session_dst_gap: datetime(2025, 3, 9, 2, 30)},
        "timestamp_ntz",
    )


def test_in_date_range_excludes_next_midnight(check):
    day = date(2025, 5, 1)
    midnight = datetime(2025, 5, 1)
    microsecond = timedelta(microseconds=1)
    cases = {
        midnight - microsecond: False,
        midnight: True,
        midnight + timedelta(1) - microsecond: True,
        midnight + timedelta(1): False,
    }
    check(lambda _: dates.in_date_range("x", day, day), cases, "timestamp_ntz")
    with pytest.raises(ValueError, match="lies after"):
        dates.in_date_range("x", day, day - timedelta(1))


def test_timestamp_literal_converts_to_utc(check):
    noon_utc_plus_2 = datetime(2025, 5, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    check(
        lambda _: dates.timestamp_literal(noon_utc_plus_2),
        {"": datetime(2025, 5, 1, 10)},
    )


def test_month_start_crosses_year_boundaries():
    assert dates.month_start(date(2025, 10, 31), 3) == date(2026, 1, 1)
    assert dates.month_start(date(2025, 3, 2), -3) == date(2024, 12, 1)


def test_parse_returns_null_for_invalid_json(check):
    # Intentionally malformed synthetic inputs.
    invalid = [
        '{"a":',
        "",
        "<html>",
        "{'a':1}",
        "NaN",
        '{"a":1} trailing',
        "[1] [2]",
        "[1]]",
        "{}}",
        None,
    ]
    check(
        lambda x: F.isnull(variants.parse(x)),
        {**dict.fromkeys(invalid, True), "null": False, " [] ": False},
    )


@pytest.mark.parametrize(
    ("reader", "fitting"),
    [
        (variants.as_integer, {"12": 12, "-3": -3}),
        (variants.as_whole_number, {"12": 12, "-3": -3, '"012"': 12}),
        (variants.as_number, {"12": 12.0, "-3": -3.0, "12.0": 12.0, "1e2": 100.0}),
        (variants.as_boolean, {"true": True}),
        (
            variants.as_string,
            {'"012"': "012", '"-3"': "-3", '"true"': "true", '"1\\n"': "1\n", '""': ""},
        ),
    ],
)
def test_strict_casts_return_null_on_type_mismatch(check, reader, fitting):
    values = [
        "12",
        "-3",
        "12.0",
        "1e2",
        "true",
        '"012"',
        '"-3"',
        '"true"',
        '"1\\n"',
        '""',
        "[1]",
        "{}",
        "null",
    ]
    check(lambda x: reader(variants.parse(x)), dict.fromkeys(values) | fitting)


def test_as_text_serializes_non_strings_as_compact_json(check):
    check(
        lambda x: variants.as_text(variants.parse(x)),
        {'"a"': "a", '[1, "é"]': '[1,"é"]', "true": "true", "null": None},
    )


def test_with_members_sets_members_of_objects_only(check):
    def set_member(x: Column) -> Column:
        return F.to_json(
            variants.with_members(variants.parse(x), a=F.lit(1).cast("variant"))
        )

    check(
        set_member,
        {
            '{"a":0,"b":{"a":null}}': '{"a":1,"b":{"a":null}}',
            "{}": '{"a":1}',
            "[2]": "[2]",
            None: None,
        },
    )


def test_parse_members_accepts_only_valid_json_objects(spark):
    # Synthetic inputs that are intentionally malformed or not JSON objects.
    invalid = [
        '{"a":"x"',
        '{"a":"x"}}',
        '{"a":"x"} trailing',
        "{'a':'x'}",
        '[{"a":"x"}]',
        '{"a":NaN}',
        "null",
        "",
        None,
    ]
    objects = {
        '{"a":"x","b":1}': "x",
        '{"a":1,"a":2}': "2",
        '{"a":{"z":1.0,"b":2}}': '{"b":2,"z":1}',
        "{}": None,
    }
    df = create_literal_df(
        spark, [(case,) for case in [*objects, *invalid]], "x string"
    )
    actual = dict(
        df.select("x", variants.parse_members("x", {"a": "string"})).collect()
    )
    assert actual == {
        case: (member,) for case, member in objects.items()
    } | dict.fromkeys(invalid)


def test_extract_member_text_fast_path_matches_json_parser(check):
    members = [
        '"out": "A b"',
        '"out":""',
        '"x": "y"',
        '"x": {"out": "deep"}',
        '"out": "\\u0041"',
        '"out" "A"',
        "",
    ]
    documents = [
        "{" + ", ".join(pair) + end
        for pair in product(members, repeat=2)
        for end in ("}", "", "}}", "}\n")
    ]

    def get_expected_member(case: str) -> str | None:
        try:
            return json.loads(case).get("out")
        except ValueError:
            return None

    check(
        lambda x: variants.extract_member_text(x, "out"),
        {case: get_expected_member(case) for case in documents},
    )


def generate_malformed_json(seed_documents: list[str], count: int) -> set[str]:
    """Generate fuzzed JSON test inputs by deleting, inserting and appending fragments. Some may still be valid."""
    rng = random.Random(5)
    fragments = [
        *'{}[]",:\\ 1e-.\n',
        "}]",
        ',"x":1',
        ",1",
        "]<html>",
        '}]{"value":[{',
        ',"is_whole":true}',
        "null",
        "",
    ]
    documents = {
        document + suffix for document in seed_documents for suffix in fragments
    }
    while len(documents) < count:
        mutated = rng.choice(seed_documents)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(mutated))
            mutated = (
                mutated[:offset]
                + rng.choice(fragments)
                + mutated[offset + rng.randint(0, 2) :]
            )
        documents.add(mutated)
    return documents


def loaded(document: str) -> list:
    """Return the parsed JSON value in a single-element list, or an empty list if the document is invalid."""
    try:
        return [json.loads(document)]
    except ValueError:
        return []


def test_all_parsers_match_python_json_validation(spark):
    documents = generate_malformed_json(
        [
            '{"out":"SPAM"}',
            '{"a": [1, {"out": 2.5}], "out": "é\\""}',
            '[{"out":"x"}]',
            "1",
            "",
        ],
        4000,
    )
    parsed_df = create_literal_df(
        spark, [(case,) for case in documents], "x string"
    ).select(
        "x",
        F.isnotnull(variants.parse("x")),
        variants.parse_members("x", {"out": "string"}),
        variants.extract_member_text("x", "out"),
    )
    for case, is_valid, members, member in parsed_df.collect():
        objects = [value for value in loaded(case) if isinstance(value, dict)]
        assert (is_valid, members is not None) == (
            bool(loaded(case)),
            bool(objects),
        ), case
        assert (
            member
            == (members and members.out)
            == (objects[0].get("out") if objects else None)
        ), case


def test_chunked_tree_parsing_validates_entire_document(spark):
    tree = "[" + '{"label":"[\\"{", "subtable" : [' * 520 + "]},{}" * 520 + "]"
    df = create_literal_df(
        spark, [(case,) for case in generate_malformed_json([tree], 80)], "x string"
    )
    parsed_df = df.select("x", deep_json.parse_tree("x", "subtable")).select(
        "x", F.isnotnull("doc")
    )
    assert all(is_valid == bool(loaded(case)) for case, is_valid in parsed_df.collect())
