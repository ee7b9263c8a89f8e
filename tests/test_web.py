"""Tests for flattening web responses and loading them into report tables."""

from datetime import date
from pathlib import Path

import pytest

from civiclake.errors import TooManyRowsError
from civiclake.operators.bounded import MAX_COLUMNS, create_empty_df
from civiclake.plans.web import reports
from civiclake.plans.web.cells import SOURCE_AND_MEDIUM
from civiclake.plans.web.layout import COMMON_COLUMNS
from civiclake.plans.web.loads import web_report_backfill, web_report_day_load
from civiclake.plans.web.responses import read_responses
from civiclake.plans.web.store import ReportStore
from civiclake.sinks.tables import Table
from civiclake.sources.schemas import SCHEMAS
from civiclake.streaming.feeds import stream_report_load
from tests.support import collect_sorted_rows

MONDAY = date(2025, 10, 13)
TUESDAY = date(2025, 10, 14)


@pytest.fixture
def respond(landing):
    def add_responses(*bodies, report="pages", day=TUESDAY, site_id=1) -> None:
        rows = [{"body": body} for body in bodies]
        landing.add(
            "web_reports",
            rows,
            client="north",
            site_id=site_id,
            report=report,
            report_day=day,
        )

    return add_responses


@pytest.fixture
def load(spark, landing, warehouse):
    def backfill_day(day: date) -> ReportStore:
        web_report_backfill(
            spark, landing.path, warehouse.root, first_day=day, last_day=day
        )
        return ReportStore(warehouse)

    return backfill_day


def get_specific_column_types(df) -> dict[str, str]:
    return {
        name: data_type for name, data_type in df.dtypes if name not in COMMON_COLUMNS
    }


def test_flatten_preserves_parents_positions_and_irregular_entries(
    spark, landing, respond
):
    leaves = [
        {"label": "x", "nb_visits": "3"},
        {"label": "x", "nb_visits": 2.0, "subtable": "none"},
    ]
    respond(
        [
            {"label": 7, "subtable": [{"subtable": leaves}], "goals": [{"label": "g"}]},
            {"subtable": []},
            None,
        ]
    )
    respond({"label": "an object"}, "0", None)
    assert collect_sorted_rows(
        reports.report_tree_flatten(spark, landing.path).drop("response_id")
    ) == [
        ("1", 1, "7", None, "7", None),
        ("1.1", 2, None, "7", "7", None),
        ("1.1.1", 3, "x", None, "7", 3),
        ("1.1.2", 3, "x", None, "7", None),
        ("2", 1, None, None, None, None),
        ("3", 1, None, None, None, None),
    ]


def test_deeply_nested_tree_is_fully_flattened(spark, landing, respond):
    tree = []
    for depth in range(300, 0, -1):
        tree = [{"nb_visits": depth, "subtable": tree}]
    respond(tree)
    flattened_df = reports.report_tree_flatten(spark, landing.path)
    assert collect_sorted_rows(flattened_df, "depth", "nb_visits") == [
        (depth, depth) for depth in range(1, 301)
    ]


def test_wide_tree_flatten_iterations_are_bounded_by_depth(spark, landing, respond):
    respond(
        [{"label": ']]"]\\', "subtable": [{"label": "[[", "subtable": [{}]}]}] * 20_000
    )
    assert collect_sorted_rows(read_responses(spark, landing.path), "nesting") == [(3,)]
    depth_counts_df = (
        reports.report_tree_flatten(spark, landing.path).groupBy("depth").count()
    )
    assert collect_sorted_rows(depth_counts_df) == [
        (1, 20_000),
        (2, 20_000),
        (3, 20_000),
    ]


def test_schema_is_inferred_per_report_with_lowercase_column_names(respond, load):
    respond(
        {
            "nb_visits": "5",
            "Rate": 0.5,
            "Search": {"Top": {"n": 1}, "none": {}},
            "hours": [8],
            "ok": True,
        },
        report="visits",
    )
    respond(
        [
            {
                "label": "/",
                "URL": None,
                "url": "/a",
                "date": "today",
                "goals": {"g": 1},
                "subtable": [{"unset": None}],
            }
        ]
    )
    store = load(TUESDAY)
    visits_df = store.read("visits")
    pages_df = store.read("pages")
    assert get_specific_column_types(visits_df) == {
        "hours": "string",
        "ok": "boolean",
        "rate": "double",
        "search.top.n": "bigint",
    }
    assert collect_sorted_rows(
        visits_df, "nb_visits", "hours", "ok", "rate", "`search.top.n`"
    ) == [(5, "[8]", True, 0.5, 1)]
    assert get_specific_column_types(pages_df) == {
        "member_date": "string",
        "unset": "string",
        "url": "string",
    }
    assert collect_sorted_rows(pages_df, "entry_path", "sub_type", "url", "date") == [
        ("1", None, "/a", TUESDAY),
        ("1.1", "/", None, TUESDAY),
    ]
    assert store.read("never loaded").isEmpty()


def test_campaign_source_and_medium_are_split(spark, landing, respond, load):
    medium_key = "MarketingCampaignsReporting_CampaignMedium"
    entries = [
        {
            SOURCE_AND_MEDIUM: "news - mail - extra",
            "MarketingCampaignsReporting_CampaignName": "Spring",
        },
        {SOURCE_AND_MEDIUM: "qr-code", medium_key: "overruled"},
        {SOURCE_AND_MEDIUM: " - "},
        {SOURCE_AND_MEDIUM: None, medium_key: "poster"},
    ]
    respond(entries, report="campaign_source_medium")
    expected = [
        (None, None, "poster"),
        (None, "", ""),
        (None, "qr-code", None),
        ("Spring", "news", "mail"),
    ]
    columns = ("campaign_name", "campaign_source", "campaign_medium")
    campaigns_df = load(TUESDAY).read("campaign_source_medium")
    assert set(get_specific_column_types(campaigns_df)) == set(columns)
    assert (
        collect_sorted_rows(campaigns_df, *columns)
        == expected
        == collect_sorted_rows(reports.campaign_columns(spark, landing.path), *columns)
    )


def test_schema_evolution_adds_columns_and_widens_types(
    spark, warehouse, respond, load
):
    respond([{"seconds": 3, "code": 7}], day=MONDAY)
    respond([{"seconds": 1}], day=MONDAY, report="downloads")
    assert get_specific_column_types(load(MONDAY).read("pages")) == {
        "code": "bigint",
        "seconds": "bigint",
    }
    respond([{"Seconds": 4.5, "code": "n/a", "users": 2}])
    store = load(TUESDAY)
    expected = [(MONDAY, 3.0, "7", None), (TUESDAY, 4.5, "n/a", 2)]
    assert (
        collect_sorted_rows(store.read("pages"), "date", "seconds", "code", "users")
        == expected
    )
    assert get_specific_column_types(store.read("downloads")) == {"seconds": "bigint"}
    direct_read_df = spark.read.parquet(
        f"{warehouse.root}/reports/report=pages", mergeSchema=True
    )
    assert (
        collect_sorted_rows(direct_read_df, "date", "seconds", "code", "users")
        == expected
    )


def test_field_with_mixed_object_and_numeric_values_loads_as_separate_columns(
    respond, load
):
    respond([{"time": {"max": 9}}, {"time": 4}, "no object"])
    respond('[{"time": 1, "time": 2}]', site_id=2)
    pages_df = load(TUESDAY).read("pages")
    assert get_specific_column_types(pages_df) == {
        "time": "bigint",
        "time.max": "bigint",
    }
    assert collect_sorted_rows(pages_df, "time", "`time.max`") == [
        (None, None),
        (None, 9),
        (2, None),
        (4, None),
    ]


def test_load_overwrites_only_slices_with_a_usable_response(
    spark, landing, warehouse, respond, load
):
    respond([{"label": "other day"}], day=MONDAY)
    respond([{"label": "old"}, {"label": "older"}])
    respond([{"label": "other site"}], site_id=2)
    web_report_backfill(spark, landing.path, warehouse.root)

    Table(spark, f"{landing.path}/web_reports.parquet").write(
        create_empty_df(spark, SCHEMAS["web_reports"])
    )
    respond([{"label": "superseded"}], [{"label": "new"}], [])
    # Synthetic failures: an error response and an intentionally malformed body.
    respond({"result": "error", "message": "busy"}, "<html>", site_id=2)
    for _ in range(2):
        store = load(TUESDAY)
        assert collect_sorted_rows(store.read("pages"), "label") == [
            ("new",),
            ("other day",),
            ("other site",),
        ]
        assert collect_sorted_rows(store.rejected(), "state", "message") == [
            ("error", "busy"),
            ("invalid", None),
        ]


def test_day_load_processes_the_day_before_run_date(spark, landing, respond):
    respond([{"label": "monday"}], day=MONDAY)
    respond([{"label": "tuesday"}])
    assert collect_sorted_rows(
        web_report_day_load(spark, landing.path, run_date=TUESDAY), "label"
    ) == [("monday",)]


def test_gaps_group_consecutive_missing_and_failed_days(spark, landing, respond):
    respond([], day=date(2025, 10, 11))
    respond([{"label": "hidden by the failed refetch"}], None, day=MONDAY)
    gaps_df = reports.report_catalogue_gaps(
        spark, landing.path, first_day=date(2025, 10, 10), last_day=TUESDAY
    )
    assert collect_sorted_rows(
        gaps_df.filter("report IN ('pages', 'visits')").drop("client", "site_id")
    ) == [
        ("pages", date(2025, 10, 10), date(2025, 10, 10), 1, 0),
        ("pages", date(2025, 10, 12), TUESDAY, 2, 1),
        ("visits", date(2025, 10, 10), TUESDAY, 5, 0),
    ]


def test_weekly_visit_change_compares_only_consecutive_weeks(spark, landing, respond):
    for day, visits in {
        date(2025, 9, 15): 9,
        date(2025, 9, 29): 0,
        date(2025, 10, 12): 4,
        MONDAY: 5,
        TUESDAY: 1,
    }.items():
        respond({"nb_visits": visits}, report="visits", day=day)
    weekly_df = reports.weekly_visit_change(spark, landing.path)
    assert [row[2:] for row in collect_sorted_rows(weekly_df)] == [
        (9, 1, None, None),
        (0, 1, None, None),
        (4, 1, 0, None),
        (6, 2, 4, 0.5),
    ]


def test_tree_exceeding_parser_depth_limit_is_flattened_and_loaded(
    spark, landing, respond, load
):
    nested_json = (
        "".join(
            f'{{"label":"é[{depth}","nb_visits":{depth},"subtable":['
            for depth in range(1, 601)
        )
        + "]}" * 600
    )
    respond(f"[{nested_json}]", report="campaign_names")
    expected = [
        (depth, f"é[{depth}", f"é[{depth - 1}" if depth > 1 else None, depth)
        for depth in range(1, 601)
    ]
    flattened_df = reports.report_tree_flatten(spark, landing.path)
    assert (
        collect_sorted_rows(flattened_df, "depth", "label", "sub_type", "nb_visits")
        == expected
    )
    assert (
        collect_sorted_rows(
            load(TUESDAY).read_all(), "entry_depth", "label", "sub_type", "nb_visits"
        )
        == expected
    )
    assert collect_sorted_rows(
        reports.campaign_columns(spark, landing.path), "nb_visits"
    ) == [(1,)]


def test_response_exceeding_column_limit_does_not_block_other_reports(
    warehouse, respond, load
):
    respond([dict.fromkeys(map(str, range(MAX_COLUMNS + 1)), 1)], report="downloads")
    respond([{"label": "/", "id": 12345678901234567890}])
    with pytest.raises(TooManyRowsError, match="downloads"):
        load(TUESDAY)
    assert collect_sorted_rows(ReportStore(warehouse).read_all(), "report") == [
        ("pages",)
    ]
    assert collect_sorted_rows(ReportStore(warehouse).read("pages"), "id") == [
        (12345678901234567890,)
    ]


def test_late_response_does_not_rewrite_other_reports(
    spark, landing, warehouse, respond
):
    def list_report_files(report: str) -> set[Path]:
        dir_patterns = (f"report_rows/*_{report}", f"reports/report={report}/*")
        return {
            file
            for pattern in dir_patterns
            for file in Path(warehouse.root).glob(f"{pattern}/*.parquet")
        }

    for report in ("pages", "downloads"):
        respond([{"label": "first"}], report=report)
    stream_report_load(spark, landing.path, warehouse.root)
    pages_files = list_report_files("pages")
    downloads_files = list_report_files("downloads")
    respond([{"label": "late"}], site_id=2)
    stream_report_load(spark, landing.path, warehouse.root)
    assert (
        len(downloads_files) == 2
        and list_report_files("downloads") == downloads_files
        and list_report_files("pages").isdisjoint(pages_files)
    )
    assert collect_sorted_rows(ReportStore(warehouse).read("pages"), "label") == [
        ("first",),
        ("late",),
    ]
