"""Streaming ingestion into tables shared with the batch jobs: the call log, web reports and prospect outbox."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.operators.keyed import anti_join
from civiclake.plans.sync.prospects import (
    PERSON_KEYS,
    PROSPECTS,
    enqueue_new_prospects,
    normalise_person_keys,
    extract_identity_users,
    prospect_outbox,
)
from civiclake.plans.usage.call_log import MONTHS_KEPT, CallLog, months_around
from civiclake.plans.web.loads import load_responses
from civiclake.plans.web.responses import classify_responses
from civiclake.plans.web.store import ReportStore
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, stream_source, verify_sources
from civiclake.streaming.runner import run_stream


def stream_call_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append streamed model calls to the call log exactly once, and return call counts per partition and host.

    A new log is initialised with the partitions that daily maintenance would have left as of ``run_date``.
    """
    verify_sources(spark, source_dir, "model_calls")
    call_log = CallLog(Warehouse(spark, output_dir))
    call_log.create(months_around(run_date, before=MONTHS_KEPT))
    call_log.ingest(source_dir, files_per_batch, every)
    return (
        call_log.read()
        .groupBy("partition_name", "host")
        .agg(F.expr("count(*) AS calls"), F.expr("max(logged_at) AS last_logged_at"))
    )


def stream_report_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally load responses into the report tables, and return a summary of each slice.

    A valid response overwrites the report for its site and day, unless a newer response is already loaded.
    """
    verify_sources(spark, source_dir, "web_reports")
    warehouse = Warehouse(spark, output_dir)
    store = ReportStore(warehouse)

    def load(batch_df: DataFrame, _: int) -> None:
        load_responses(store, classify_responses(batch_df), keep_later=True)

    run_stream(
        stream_source(spark, source_dir, "web_reports", files_per_batch),
        load,
        warehouse,
        "report_load",
        every,
    )
    return store.slices()


def stream_new_prospects(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enqueue one message for each identity service user who is not already a known prospect.

    Messages are deduplicated against the outbox, which is shared with the nightly sync.
    Returns the person keys of all messages in the outbox.
    """
    verify_sources(spark, source_dir, "api_objects", "sheet_records")
    warehouse = Warehouse(spark, output_dir)

    def enqueue_batch(batch_df: DataFrame, _: int) -> None:
        known_df = normalise_person_keys(
            PROSPECTS.landed(read_source(spark, source_dir, "sheet_records"))
        )
        incoming_df = normalise_person_keys(extract_identity_users(batch_df)).distinct()
        enqueue_new_prospects(warehouse, anti_join(incoming_df, known_df, PERSON_KEYS))

    objects_df = stream_source(spark, source_dir, "api_objects", files_per_batch)
    run_stream(
        objects_df.filter("kind = 'identity_user'"),
        enqueue_batch,
        warehouse,
        "new_prospects",
        every,
    )
    person = F.from_json("payload", ", ".join(f"{key} string" for key in PERSON_KEYS))
    return (
        prospect_outbox(warehouse)
        .read()
        .select(person.alias("person"))
        .select("person.*")
    )
