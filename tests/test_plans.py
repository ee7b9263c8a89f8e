"""Tests for the physical plan properties that determine whether a query scales."""

import inspect
import re

import pytest

from civiclake.catalog import JOBS
from civiclake.sinks.tables import Table

QUERIES = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]
WRITING_JOBS = [
    "card_repoint",
    "dashboard_provisioning",
    "ledger_export",
    "nightly_tenant_run",
    "platform_inventory_sync",
    "prospect_sync",
    "sheet_cascade_quarantine",
    "sheet_dump_document",
    "stream_daily_usage",
    "usage_daily_maintenance",
]


def assert_plan_is_scalable(plan: str) -> None:
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.fixture
def plan_of(spark, samples, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name: str) -> str:
        JOBS[name](session, str(samples / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_python_udf_cross_join_or_single_partition_sort(
    plan_of, name
):
    assert_plan_is_scalable(plan_of(name))


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_write_and_checkpoint_plans_are_scalable(spark, samples, monkeypatch, name):
    def capture_plan(action, df_arg_index: int):
        def wrapper(*args):
            plans.append(
                args[df_arg_index]._jdf.queryExecution().executedPlan().toString()
            )
            return action(*args)

        return wrapper

    plans, df_class = [], type(spark.range(0))
    monkeypatch.setattr(Table, "_save", capture_plan(Table._save, 1))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint, 0))
    JOBS[name](spark, str(samples / "sf0.001"))
    assert plans
    assert_plan_is_scalable("\n".join(plans))


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("aggregate_by_processes", "EqualTo(kind,process)", "body"),
        ("aggregate_by_referrers", "EqualTo(report,referrers)", "fetched_at"),
        ("aggregate_by_authoring_users", "In(participation_type", "email"),
        ("new_prospects", "EqualTo(table_id,Prospects)", "record_id"),
        ("questionnaire_checks", "In(questionnaire_id", "user_id"),
        ("version_changes", "EqualTo(polled_at", "api_version"),
        ("usage_by_namespace", "IsNotNull(ts)", "conditions"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    scans = "\n".join(line for line in plan_of(name).splitlines() if "FileScan" in line)
    assert pushed in scans
    assert unread not in scans


@pytest.mark.parametrize("name", ["aggregate_by_referrers", "report_schema_evolution"])
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_top_authors_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_authors"))
