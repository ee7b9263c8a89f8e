"""Tests for cross-tenant tables, tenant metrics and the nightly run."""

from datetime import date, datetime
from pathlib import Path

import pytest

from civiclake.errors import JOB_FAILURES, DataQualityError, SourceSchemaError
from civiclake.functions.dates import month_start
from civiclake.operators import bounded
from civiclake.operators.skew import ROWS_PER_SHARD, find_hot_keys
from civiclake.plans.tenants import aggregates, duckdb_sql, insights
from civiclake.plans.tenants.nightly import RUN_LOG_SCHEMA, nightly_tenant_run
from civiclake.plans.tenants.refresh import CROSS_TENANT_TABLES, crossclient_refresh
from civiclake.plans.web.store import ReportStore
from civiclake.sinks.tables import Table
from civiclake.sources.landing import read_source
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    get_shuffle_exchanges,
)

YESTERDAY = date(2025, 10, 14)


def test_refreshed_tables_match_reference_sql(spark, samples, warehouse):
    source_dir = str(samples / "sf0.001")
    warehouse.publish("aggregate_by_users", spark.range(3))
    crossclient_refresh(spark, source_dir, warehouse.root)
    assert len(warehouse.names()) == 18
    for query in CROSS_TENANT_TABLES:
        statement = f"FROM ({getattr(duckdb_sql, query.__name__.upper())}) SEMI JOIN tenants USING (client)"
        assert_matches_sql(
            warehouse.table(query.__name__).read(), statement, source_dir
        )


def test_refresh_excludes_unregistered_clients(spark, landing):
    landing.add("tenants", [{"client": "north"}, {"client": "idle"}])
    landing.add("platform_users", [{"client": "north"}, {"client": "gone"}], id=1)
    counts_df = crossclient_refresh(spark, landing.path).filter(
        "table_name = 'aggregate_by_users'"
    )
    assert collect_sorted_rows(counts_df, "client", "row_count") == [
        ("idle", 0),
        ("north", 1),
    ]


def test_refresh_validates_source_schemas_before_writing(spark, landing, warehouse):
    spark.range(1).write.parquet(
        f"{landing.path}/form_answers.parquet", mode="overwrite"
    )
    with pytest.raises(SourceSchemaError, match="form_answers"):
        crossclient_refresh(spark, landing.path, warehouse.root)
    assert warehouse.names() == []


def test_refresh_fails_when_a_write_fails(spark, landing, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(JOB_FAILURES):
        crossclient_refresh(spark, landing.path, str(tmp_path / "a file"))


def test_join_keys_are_scoped_to_tenant(spark, landing):
    landing.add(
        "platform_users",
        [{"client": "north", "spam": None}, {"client": "south", "spam": True}],
        id=1,
    )
    landing.add(
        "platform_records",
        [{"client": "north", "kind": "component", "id": 5, "ps_title": "Parks"}],
    )
    participations = [
        {"client": "north", "participation_id": None},
        {"client": "south"},
        {"client": "east"},
    ]
    landing.add(
        "participations", participations, user_id=1, component_id=5, participation_id=1
    )
    assert collect_sorted_rows(
        aggregates.aggregate_by_participating_users(spark, landing.path)
    ) == [("north", 1, 0)]
    assert collect_sorted_rows(
        aggregates.aggregate_by_participations(spark, landing.path)
    ) == [("north", None, None, "Parks", 0, 1)]


def test_counts_are_correct_for_salted_hot_key(spark, landing):
    landing.add(
        "platform_records",
        [{"kind": "component"}, {"kind": "form"}],
        client="north",
        id=1,
    )
    skewed_rows = [
        {"user_id": i % 500 if i % 3 else None} for i in range(3 * ROWS_PER_SHARD)
    ]
    landing.add(
        "participations",
        skewed_rows,
        client="north",
        component_id=1,
        participation_id=1,
    )
    landing.add(
        "form_answers", skewed_rows, client="north", component_id=1, questionnaire_id=1
    )
    assert find_hot_keys(
        read_source(spark, landing.path, "participations"), ["client", "component_id"]
    )
    for query in (
        aggregates.aggregate_by_participations,
        aggregates.aggregate_by_form_answerers_status,
    ):
        assert_matches_sql(
            query(spark, landing.path),
            getattr(duckdb_sql, query.__name__.upper()),
            landing.path,
        )


@pytest.fixture
def shuffled_counts(spark, landing):
    """Return a callable that runs ``aggregate_by_participations`` with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return lambda: aggregates.aggregate_by_participations(session, landing.path)


def test_users_of_uniquely_named_components_are_shuffled_only_for_join(
    shuffled_counts, landing
):
    components = [{"id": i, "ps_title": f"Space {i}"} for i in range(5)]
    landing.add("platform_records", components, client="north", kind="component")
    participations = [
        {"participation_id": i, "component_id": i % 5, "user_id": i % 500}
        for i in range(1000)
    ]
    landing.add("participations", participations, client="north")
    counts_df = shuffled_counts()
    assert [
        (row.participation_count, row.participating_user_count)
        for row in counts_df.collect()
    ] == [(200, 100)] * 5
    shuffle_sizes = [
        shuffle.metrics().apply("shuffleRecordsWritten").value()
        for shuffle in get_shuffle_exchanges(counts_df)
    ]
    assert [size for size in shuffle_sizes if size > len(components)] == [
        len(participations)
    ]


def test_distinct_participant_count_handles_shared_names_nulls_and_duplicate_ids(
    shuffled_counts, landing
):
    titles = [
        (1, "Parks"),
        (2, "Parks"),
        (3, None),
        (4, None),
        (5, "Roads"),
        (5, "Roads"),
        (6, "Arts"),
        (6, "Bikes"),
    ]
    components = [
        {"id": component_id, "ps_title": title} for component_id, title in titles
    ]
    landing.add("platform_records", components, client="north", kind="component")
    assert collect_sorted_rows(shuffled_counts()) == []
    variants = [
        {},
        {},
        {"user_id": None},
        {"user_id": 8, "participation_id": None},
        {"participation_type": "Vote"},
    ]
    participations = [
        {"component_id": component_id, **variant}
        for component_id in (1, 2, 3, 4, 5, 6, 99, None)
        for variant in variants
    ]
    landing.add(
        "participations", participations, client="north", user_id=7, participation_id=1
    )
    components_per_title = {None: 2, "Arts": 1, "Bikes": 1, "Parks": 2, "Roads": 2}
    assert collect_sorted_rows(shuffled_counts().drop("client", "component_name")) == [
        *[(None, title, 3 * count, 2) for title, count in components_per_title.items()],
        *[("Vote", title, count, 1) for title, count in components_per_title.items()],
    ]


def test_distinct_participant_count_handles_skewed_component_name(
    spark, shuffled_counts, landing
):
    components = [{"id": i} for i in range(3 * ROWS_PER_SHARD)]
    landing.add("platform_records", components, client="north", kind="component")
    landing.add(
        "participations",
        [{"component_id": 1}, {"component_id": 2}],
        client="north",
        user_id=7,
    )
    assert find_hot_keys(
        read_source(spark, landing.path, "platform_records"),
        ["client", "component_name", "ps_title"],
    )
    assert collect_sorted_rows(shuffled_counts()) == [("north", None, None, None, 0, 1)]


def test_participants_are_deduplicated_across_hot_key_shards(shuffled_counts, landing):
    landing.add(
        "platform_records",
        [{"id": 1}, {"id": 2, "ps_title": "Parks"}],
        client="north",
        kind="component",
    )
    skewed_rows = [
        {"user_id": i % 500 if i % 3 else None} for i in range(3 * ROWS_PER_SHARD)
    ]
    landing.add(
        "participations",
        [*skewed_rows, {"component_id": 2, "user_id": 7}],
        client="north",
        component_id=1,
    )
    assert collect_sorted_rows(
        shuffled_counts(), "ps_title", "participating_user_count"
    ) == [(None, 500), ("Parks", 1)]


def test_participations_are_not_shuffled_for_broadcast_join(spark, landing):
    landing.add("platform_records", [{"id": 1}], client="north", kind="component")
    landing.add("participations", [{"component_id": 1}], client="north")
    shuffles = get_shuffle_exchanges(
        aggregates.aggregate_by_participations(spark, landing.path)
    )
    assert not any(
        "component_id" in shuffle.schema().fieldNames() for shuffle in shuffles
    )


def test_each_tenant_with_initiatives_gets_one_placeholder_row(spark, landing):
    initiatives = [
        {"client": "north", "id": 1},
        {"client": "north", "id": 2},
        {"client": "south", "id": 1},
    ]
    landing.add("platform_records", initiatives, kind="initiative")
    assert collect_sorted_rows(
        aggregates.aggregate_by_participatory_spaces(spark, landing.path)
    ) == [
        (client, "initiatives", 0, "N/A", "N/A", None) for client in ("north", "south")
    ]


def test_growth_skips_months_without_signups_and_calendar_includes_them(spark, landing):
    months = [
        month_start(date(2025, 10, 1), -months_ago)
        for months_ago in range(15)
        if months_ago not in (3, 4)
    ]
    signup_times = [datetime(month.year, month.month, 9) for month in months] + [None]
    landing.add(
        "platform_users",
        [{"id": i, "created_at": ts} for i, ts in enumerate(signup_times)],
        client="north",
    )
    assert collect_sorted_rows(
        aggregates.aggregate_by_users_growth(spark, landing.path)
    ) == [("north", datetime(2025, 10, 1), 13, 1)]
    calendar = collect_sorted_rows(
        insights.users_growth_calendar(spark, landing.path, run_date=date(2025, 11, 30))
    )
    assert calendar[-2:] == [
        ("north", date(2025, 10, 1), 1, 13, 3),
        ("north", date(2025, 11, 1), 0, 13, 4),
    ]
    assert len(calendar) == 16


def test_ordered_aggregates_return_sorted_rows(spark, samples):
    source_dir = str(samples / "sf0.01")
    for query in (
        aggregates.aggregate_by_proposal_authoring_users,
        aggregates.aggregate_by_comment_authoring_users,
    ):
        sort_keys = [
            (row.client, -row[-1]) for row in query(spark, source_dir).collect()
        ]
        assert sort_keys == sorted(sort_keys)
    sort_keys = [
        row[:2]
        for row in aggregates.aggregate_by_form_answerers_status(
            spark, source_dir
        ).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_age_groups_change_on_the_birthday(spark, landing):
    birth_dates = [
        date(1995, 10, 15),
        date(1995, 10, 16),
        date(2025, 10, 15),
        date(2025, 10, 16),
        None,
    ]
    landing.add(
        "platform_users",
        [{"id": i, "date_of_birth": dob} for i, dob in enumerate(birth_dates)],
        client="north",
    )
    age_groups = collect_sorted_rows(
        insights.participation_demographics(spark, landing.path), "age_group", "users"
    )
    assert age_groups == [(None, 2), (0, 1), (20, 1), (30, 1)]


def assert_participants_are_close(spark, source_dir: str) -> None:
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(duckdb_sql.EXACT_PARTICIPANTS, source_dir).to_pylist()
    )
    for actual, expected in zip(
        collect_sorted_rows(insights.approx_participants(spark, source_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_participants_within_tolerance_on_sample_data(spark, samples):
    assert_participants_are_close(spark, str(samples / "sf0.01"))


def test_approx_participants_within_tolerance_for_large_tenant(spark, landing):
    participations = [
        {
            "user_id": i % 70_001,
            "participation_date": datetime(2025, 1 + i // 40_000, 1),
        }
        for i in range(120_000)
    ]
    landing.add(
        "participations",
        [*participations, {"user_id": None}, {"user_id": 1}],
        client="north",
    )
    assert_participants_are_close(spark, landing.path)


@pytest.fixture
def night(landing):
    landing.add(
        "tenants",
        [
            {"client": "north", "questionnaire_ids": [1, 1, 2, None]},
            {"client": "south", "questionnaire_ids": [1]},
        ],
    )
    # The last body is synthetic, deliberately truncated JSON.
    responses = [
        {"report": "pages", "body": [{"label": "/"}]},
        {"report": "pages", "body": [{"label": "/"}], "client": "gone"},
        {"report": "downloads", "body": []},
        {"report": "visits", "body": {"nb_visits": 1}},
        {"report": "visits", "body": {"result": "error", "message": "busy"}},
        {"report": "pages", "body": "[{", "client": "south"},
    ]
    landing.add(
        "web_reports", responses, client="north", site_id=1, report_day=YESTERDAY
    )
    answer = {
        "questionnaire_id": 1,
        "question_type": "single_option",
        "session_token": "s",
        "position": 1,
        "answer_id": 1,
    }
    landing.add(
        "form_answers",
        [{"client": "north"}, {"client": "south"}],
        question_title="Q",
        answer="yes",
        **answer,
    )
    return landing


def test_nightly_run_isolates_failures_and_logs_their_reasons(spark, night, warehouse):
    assert collect_sorted_rows(
        nightly_tenant_run(spark, night.path, warehouse.root)
    ) == [
        ("north", "questionnaires", "failed", 1, 0, 1),
        ("north", "web_reports", "failed", 1, 1, 1),
        ("south", "questionnaires", "done", 1, 0, 0),
        ("south", "web_reports", "failed", 0, 0, 1),
    ]
    failures_df = (
        warehouse.table("run_log", RUN_LOG_SCHEMA).read().filter("outcome = 'failed'")
    )
    assert collect_sorted_rows(failures_df, "unit", "reason") == [
        ("questionnaire 2", "the questionnaire has no single-choice answers"),
        ("site 1, report pages", "the response is not JSON"),
        ("site 1, report visits", "the service reported an error: busy"),
    ]
    assert collect_sorted_rows(
        ReportStore(warehouse).read_all(), "client", "report"
    ) == [("north", "pages")]


def test_resumed_nightly_run_retries_only_failed_units(spark, night, warehouse):
    blocking_file = Path(warehouse.root, "forms", "client=south")
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    first_run_df = nightly_tenant_run(spark, night.path, warehouse.root).filter(
        "stage = 'questionnaires'"
    )
    assert collect_sorted_rows(
        first_run_df, "client", "loaded_units", "failed_units"
    ) == [("north", 1, 1), ("south", 0, 1)]

    blocking_file.unlink()
    loaded_files = {
        file
        for folder in ("forms", "reports")
        for file in Path(warehouse.root, folder).rglob("*.parquet")
    }
    assert_matches_sql(
        nightly_tenant_run(spark, night.path, warehouse.root),
        duckdb_sql.NIGHTLY_TENANT_RUN,
        night.path,
    )
    assert loaded_files and all(file.exists() for file in loaded_files)


def test_unit_load_failure_does_not_affect_other_units(
    spark, night, warehouse, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_COLUMNS", 3)
    wide_report = {
        "client": "south",
        "site_id": 1,
        "report": "pages",
        "body": [dict.fromkeys("abcd", 1)],
    }
    night.add("web_reports", [wide_report], report_day=YESTERDAY)
    questions = [
        {"position": position, "answer_id": position} for position in range(2, 6)
    ]
    common_fields = {
        "question_type": "single_option",
        "question_title": "Q",
        "session_token": "s",
    }
    night.add(
        "form_answers", questions, client="south", questionnaire_id=1, **common_fields
    )
    assert collect_sorted_rows(
        nightly_tenant_run(spark, night.path, warehouse.root).drop("status")
    ) == [
        ("north", "questionnaires", 1, 0, 1),
        ("north", "web_reports", 1, 1, 1),
        ("south", "questionnaires", 0, 0, 1),
        ("south", "web_reports", 0, 0, 1),
    ]
    assert collect_sorted_rows(
        ReportStore(warehouse).read_all(), "client", "report"
    ) == [("north", "pages")]


def test_rerun_loads_newer_response(spark, night, warehouse):
    first_run_rows = collect_sorted_rows(
        nightly_tenant_run(spark, night.path, warehouse.root)
    )
    night.add(
        "web_reports",
        [{"body": [{"label": "new"}]}],
        client="north",
        site_id=1,
        report="pages",
        report_day=YESTERDAY,
    )
    assert (
        collect_sorted_rows(nightly_tenant_run(spark, night.path, warehouse.root))
        == first_run_rows
    )
    assert collect_sorted_rows(ReportStore(warehouse).read_all(), "label") == [("new",)]


def test_failed_stage_does_not_block_next_stage(spark, night):
    Table(spark, f"{night.path}/web_reports.parquet").write(spark.range(1))
    south_df = nightly_tenant_run(spark, night.path).filter("client = 'south'")
    assert collect_sorted_rows(south_df, "stage", "status") == [
        ("questionnaires", "done"),
        ("web_reports", "failed"),
    ]


def test_nightly_quality_gate_raises_only_after_all_stages_run(spark, night, warehouse):
    with pytest.raises(DataQualityError, match="busy"):
        nightly_tenant_run(spark, night.path, warehouse.root, gate=True)
    assert warehouse.section("forms").names() == ["client=north", "client=south"]
