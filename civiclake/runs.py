"""Job run audit logging and failure alerting."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.errors import JOB_FAILURES, summarize_error
from civiclake.functions.variants import json_object
from civiclake.operators.bounded import create_literal_df
from civiclake.sinks.outbox import Outbox
from civiclake.sinks.tables import Warehouse

log = logging.getLogger(__name__)

_RUN_SCHEMA = """
    application_id string, options string, started_at timestamp_ntz, ended_at timestamp_ntz, error string
"""
_ALERT_TEMPLATE = (
    "Job %s failed in %s.\nStarted: %s UTC\nOptions: %s\nApplication: %s\nReason: %s"
)


@contextmanager
def recorded_run(warehouse: Warehouse, job: str, options: str) -> Iterator[None]:
    """Record the wrapped run in ``job_runs``. On failure, also enqueue a chat alert and re-raise."""
    started_at = _now()
    try:
        yield
    except Exception as error:
        try:
            _record_run(warehouse, job, options, started_at, summarize_error(error))
        except JOB_FAILURES:
            log.exception("the failure of %s could not be recorded", job)
        raise
    _record_run(warehouse, job, options, started_at, None)


def job_runs(warehouse: Warehouse) -> DataFrame:
    """Return the run history of all jobs. ``error`` is null for successful runs."""
    return warehouse.table("job_runs", f"{_RUN_SCHEMA}, job string").read()


def failure_outbox(warehouse: Warehouse, job: str) -> Outbox:
    """Return a job's alert outbox. Jobs run concurrently, so each has its own outbox and ``job_runs`` partition."""
    return Outbox(warehouse, f"{job}_failures")


def _record_run(
    warehouse: Warehouse,
    job: str,
    options: str,
    started_at: datetime,
    error: str | None,
) -> None:
    application_id = warehouse.spark.sparkContext.applicationId
    run_df = create_literal_df(
        warehouse.spark,
        [(application_id, options, started_at, _now(), error)],
        _RUN_SCHEMA,
    )
    warehouse.section("job_runs").table(f"job={job}").write(run_df, "append")
    if error is not None:
        detail_cols = (
            F.col("started_at").cast("string"),
            "options",
            "application_id",
            "error",
        )
        text = F.format_string(
            _ALERT_TEMPLATE, F.lit(job), F.lit(warehouse.root), *detail_cols
        )
        failure_outbox(warehouse, job).post(
            run_df, ["application_id", "started_at"], json_object(text.alias("text"))
        )


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
