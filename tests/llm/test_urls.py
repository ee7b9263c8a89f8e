"""Tests for URL rules and the path-template tree. All URLs are synthetic."""

from pyspark.sql import functions as F

from civiclake.llm import queries
from civiclake.llm.urls import classify_urls
from civiclake.operators.bounded import create_literal_df
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    preserves_conflicting_columns,
    get_physical_plan,
)
from tests.support import assert_same_rows, collect_sorted_rows


def apply_url_rules(spark, rows, rules=()):
    pages_df = create_literal_df(spark, rows, "url string, bad boolean")
    conflicting_columns = {
        name: F.lit("mine")
        for name in (*CONFLICTING_COLUMN_NAMES, "host", "shape", "verdict")
    }
    return classify_urls(pages_df.withColumns(conflicting_columns), F.col("bad"), rules)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 5000
    expected = [
        (
            "https://WWW.Example.ORG/es/5?q=/x",
            "www.example.org",
            "/es/5",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://com/de/://a.org/", "com", "/de/://a.org/", "com/de/", "block"),
        ("://É.net/a\nb", "É.net", "/a\nb", None, "allow"),
        (f"http://example.net{deep_path}", "example.net", deep_path, None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.org/es/", "", None, None)],
    ]
    classified_df = apply_url_rules(
        spark, [(url, None) for url, *_ in expected], queries.URL_RULES
    )
    assert_same_rows(
        collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict"),
        expected,
    )
    assert preserves_conflicting_columns(classified_df)


def test_path_templates_are_generalised_merged_and_blocked(spark):
    def build_section_rows(pattern, is_bad, host="example.net"):
        """Return rows for 20 labelled pages and one unlabelled page matching the path pattern."""
        return [
            (
                f"http://{host}" + pattern.format(page_index, chr(97 + page_index) * 3),
                is_bad if page_index else None,
            )
            for page_index in range(21)
        ]

    rows = [
        *build_section_rows("/news/{0}.html", False),
        *build_section_rows("/blog/{0}.html", False),
        *build_section_rows("/help/{0}.html", False),
        *build_section_rows("/tag/{1}/feed", True),
        *build_section_rows("/en/{0}", False, "other.example.net"),
        *build_section_rows("/fr/{0}", False, "other.example.net"),
        *build_section_rows("/tag/{1}/feed", False, "third.example.net"),
        *build_section_rows("/fr/{0}", True, "example.com"),
        ("http://once.example.net/1", True),
    ]
    classified_df = apply_url_rules(spark, rows, queries.URL_RULES)
    assert_same_rows(
        collect_sorted_rows(
            classified_df.groupBy("host", "template", "verdict").count()
        ),
        [
            ("example.net", "/*~0.0/{n}.html", "allow", 63),
            ("example.net", "/tag/*/feed", "block", 21),
            ("other.example.net", "/*/{n}", "allow", 42),
            ("third.example.net", "/tag/*/feed", "allow", 21),
            ("example.com", "/fr/{n}", "allow", 21),
            ("once.example.net", "/*", "allow", 1),
        ],
    )
    host_bad_rate = (20 + 4 * 0.1) / (80 + 4)
    assert_same_rows(
        collect_sorted_rows(
            classified_df.filter("verdict = 'block'").select("purity").distinct()
        ),
        [((20 + 4 * host_bad_rate) / 24,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(apply_url_rules(spark, [])) == []


def test_classifies_all_sample_urls_without_python_udfs(spark, samples):
    classified_df = queries.url_verdicts(spark, str(samples / "sf0.01"))
    assert collect_sorted_rows(
        classified_df.filter("verdict IN ('allow', 'block') AND purity > 0"), "page_id"
    ) == [(page_id,) for page_id in range(250)]
    assert "Python" not in get_physical_plan(classified_df)
