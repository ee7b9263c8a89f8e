"""Batch jobs that load web reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions.dates import validate_date_range
from civiclake.plans.web.responses import (
    SLICE_KEYS,
    read_responses,
    select_responses_for_load,
)
from civiclake.plans.web.store import ReportStore
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import verify_sources


def load_responses(
    store: ReportStore, responses_df: DataFrame, keep_later: bool = False
) -> None:
    """Load each slice's latest response with data and quarantine failed responses.

    Slices with no incoming data are left unchanged. With ``keep_later``, so are slices whose stored
    response is newer than the incoming one.
    """
    selected_df = checkpoint(select_responses_for_load(responses_df))
    valid_df = selected_df.filter("state = 'data'")
    run_concurrently(
        responses_df.sparkSession,
        [
            lambda: store.load(
                store.without_superseded(valid_df) if keep_later else valid_df
            ),
            lambda: store.set_aside(selected_df),
        ],
    )


def web_report_day_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Load the day before ``run_date`` into one flat table per report and return that day's rows."""
    day = run_date - timedelta(days=1)
    store = _load_days(spark, source_dir, output_dir, day, day)
    return (
        store.read_all()
        .filter(F.col("date") == day)
        .select(*SLICE_KEYS, "label", "sub_type", "nb_visits")
    )


def web_report_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = defaults.FIRST_REPORT_DAY,
    last_day: date = defaults.LAST_COMPLETE_DAY,
) -> DataFrame:
    """Backfill a date range in one run, leaving other dates unchanged; return a summary of each stored slice."""
    return _load_days(spark, source_dir, output_dir, first_day, last_day).slices()


def _load_days(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    first_day: date,
    last_day: date,
) -> ReportStore:
    validate_date_range(first_day, last_day)
    verify_sources(spark, source_dir, "web_reports")
    store = ReportStore(Warehouse(spark, output_dir))
    load_responses(
        store,
        read_responses(spark, source_dir).filter(
            F.col("date").between(first_day, last_day)
        ),
    )
    return store
