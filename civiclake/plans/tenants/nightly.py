"""Entry point for the nightly tenant pipeline: web reports, then questionnaire filters.

Each stage runs once for all tenants and is split into units (a site's report or a questionnaire)
that fail independently. Each unit's outcome is written to ``run_log``. A resumed run skips units
already logged as loaded, unless a newer response has landed for them.
"""

import logging
from collections import deque
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.errors import JOB_FAILURES, summarize_error
from civiclake.operators.columns import union_all
from civiclake.operators.keyed import get_latest_records
from civiclake.operators.quality import require_no_violations
from civiclake.plans.forms.answers import get_configured_questionnaires
from civiclake.plans.forms.filters import build_outcomes, publish_filter_tables
from civiclake.plans.web.responses import (
    SLICE_KEYS,
    read_responses,
    select_responses_for_load,
)
from civiclake.plans.web.store import ReportStore
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, verify_sources
from civiclake.sources.per_tenant import with_questionnaire_ids

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = """
    client string, unit string, outcome string, reason string, response_id bigint, run_date date, stage string
"""
# Enough to isolate dozens of bad units. Beyond that, assume a storage failure and leave the rest for a rerun.
MAX_FAILED_LOADS = 500

_UNIT_KEYS = ["client", "unit"]


def nightly_tenant_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    gate: bool = False,
    questionnaire_ids: str | None = None,
) -> DataFrame:
    """Run the nightly stages in order and count each tenant's loaded, empty and failed units.

    If a stage cannot read its source, it is logged as failed for every tenant and the next stage still runs.
    If ``gate`` is set and any unit failed, the job fails after all stages finish. The JSON setting
    ``questionnaire_ids``, e.g. ``{"a_client": [98, 2]}``, overrides the lists in the tenant registry.
    """
    verify_sources(spark, source_dir, "tenants")
    warehouse = Warehouse(spark, output_dir)
    tenants = read_source(spark, source_dir, "tenants")
    if questionnaire_ids is not None:
        tenants = with_questionnaire_ids(tenants, questionnaire_ids)
    run_log = warehouse.table("run_log", RUN_LOG_SCHEMA, ("run_date", "stage"))
    stages: dict[str, Callable[[DataFrame], DataFrame]] = {
        "web_reports": lambda loaded_units: _load_web_reports(
            warehouse, source_dir, tenants, run_date, loaded_units
        ),
        "questionnaires": lambda loaded_units: _load_questionnaires(
            warehouse, source_dir, tenants, loaded_units
        ),
    }

    for stage, run_stage in stages.items():
        stage_log = run_log.read().filter(
            (F.col("run_date") == run_date) & (F.col("stage") == stage)
        )
        loaded_units = stage_log.filter("outcome = 'loaded'").drop("run_date", "stage")
        try:
            outcomes = run_stage(loaded_units)
        except JOB_FAILURES as error:
            log.exception("stage %s failed", stage)
            failure_columns = [
                F.lit(value) for value in ("*", "failed", summarize_error(error), None)
            ]
            outcomes = loaded_units.union(tenants.select("client", *failure_columns))
        run_log.replace_partitions(
            outcomes.withColumns({"run_date": F.lit(run_date), "stage": F.lit(stage)})
        )

    expected_stages = tenants.select(
        "client", F.explode(F.lit(list(stages))).alias("stage")
    )
    current_run_log = run_log.read().filter(F.col("run_date") == run_date)
    if gate:
        require_no_violations(
            current_run_log.filter("outcome = 'failed'"),
            "every unit of the nightly run must load",
        )
    return (
        current_run_log.unionByName(expected_stages, allowMissingColumns=True)
        .groupBy("client", "stage")
        .agg(
            F.expr("if(count_if(outcome = 'failed') > 0, 'failed', 'done') AS status"),
            *[
                F.expr(f"count_if(outcome = '{name}') AS {name}_units")
                for name in ("loaded", "empty", "failed")
            ],
        )
    )


def _load_web_reports(
    warehouse: Warehouse,
    source_dir: str,
    tenants: DataFrame,
    run_date: date,
    loaded_units: DataFrame,
) -> DataFrame:
    """Load the previous day's reports. A unit's latest response sets its outcome, even if an earlier one was valid."""
    spark = warehouse.spark
    verify_sources(spark, source_dir, "web_reports")
    responses = (
        read_responses(spark, source_dir)
        .filter(F.col("date") == run_date - timedelta(days=1))
        .join(tenants, "client", "left_semi")
    )
    classified = checkpoint(select_responses_for_load(responses))
    units = checkpoint(
        get_latest_records(classified.drop("body"), SLICE_KEYS, "response_id")
        .withColumn("unit", F.expr("'site ' || site_id || ', report ' || report"))
        .join(
            loaded_units.selectExpr(*_UNIT_KEYS, "response_id", "true AS done"),
            [*_UNIT_KEYS, "response_id"],
            "left",
        )
    )
    store = ReportStore(warehouse)
    pending = units.filter("state = 'data' AND done IS NULL")
    failures, _ = run_concurrently(
        spark,
        [
            lambda: _load_with_failure_isolation(store, pending),
            lambda: store.set_aside(classified),
        ],
    )
    reason = """
        CASE state WHEN 'invalid' THEN 'the response is not JSON'
                   WHEN 'error' THEN concat_ws(': ', 'the service reported an error', message)
                   ELSE failure END
    """
    outcome = "CASE WHEN reason IS NOT NULL THEN 'failed' WHEN state = 'data' THEN 'loaded' ELSE 'empty' END AS outcome"
    units_with_reason = units.join(failures, _UNIT_KEYS, "left").withColumn(
        "reason", F.expr(reason)
    )
    return units_with_reason.selectExpr(*_UNIT_KEYS, outcome, "reason", "response_id")


def _load_with_failure_isolation(store: ReportStore, units: DataFrame) -> DataFrame:
    """Load all units as one batch, bisecting on error, and return each failed unit with its ``failure`` message."""
    failures = [units.selectExpr(*_UNIT_KEYS, "string(null) AS failure").limit(0)]
    batches, failed_loads = deque([units]), 0
    while batches:
        batch = batches.popleft()
        try:
            store.load(batch)
        except JOB_FAILURES as error:
            log.warning("a load of web reports failed: %s", summarize_error(error))
            failed_loads += 1
            unit_hash = F.xxhash64(*_UNIT_KEYS)
            min_hash, max_hash = batch.select(
                F.min(unit_hash), F.max(unit_hash)
            ).first()
            if min_hash == max_hash or failed_loads > MAX_FAILED_LOADS:
                failures.append(
                    batch.select(
                        *_UNIT_KEYS, F.lit(summarize_error(error)).alias("failure")
                    )
                )
            else:
                in_lower_half = unit_hash <= (min_hash + max_hash) // 2
                batches += [batch.filter(in_lower_half), batch.filter(~in_lower_half)]
    return union_all(failures)


def _load_questionnaires(
    warehouse: Warehouse, source_dir: str, tenants: DataFrame, loaded_units: DataFrame
) -> DataFrame:
    verify_sources(warehouse.spark, source_dir, "form_answers")
    unit = F.expr("'questionnaire ' || questionnaire_id")
    pending = (
        get_configured_questionnaires(tenants)
        .withColumn("unit", unit)
        .join(loaded_units, _UNIT_KEYS, "left_anti")
    )
    answers = read_source(warehouse.spark, source_dir, "form_answers")
    outcomes = build_outcomes(
        warehouse.spark, publish_filter_tables(warehouse, answers, pending.drop("unit"))
    )
    outcome = F.expr("if(reason IS NULL, 'loaded', 'failed')")
    return loaded_units.union(
        outcomes.select("client", unit, outcome, "reason", F.lit(None))
    )
