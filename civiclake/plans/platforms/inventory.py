"""Compare polled deployments with the platform inventory in the shared spreadsheet."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.errors import JOB_FAILURES, summarize_error
from civiclake.functions.dates import parse_utc_date, timestamp_literal
from civiclake.functions.variants import json_object
from civiclake.operators.bounded import create_empty_df
from civiclake.operators.keyed import pair_latest_records
from civiclake.operators.skew import spread
from civiclake.plans.platforms.history import (
    to_history_rows,
    change_type,
    history_table,
    read_history,
    detect_version_changes,
)
from civiclake.plans.platforms.polls import (
    COMPARISON_COLUMNS,
    PLATFORM_KEYS,
    normalise_deployments,
)
from civiclake.plans.sync.target import SyncTarget
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.outbox import Outbox
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, verify_sources
from civiclake.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

INVENTORY = SyncTarget(
    "Platforms",
    keys=PLATFORM_KEYS,
    cells={
        "namespace": "Text",
        "name": "Text",
        "host": "Text",
        "ready": "Text",
        "version": "Text",
        "image": "Text",
        "last_update": "Date",
    },
    stripped=COMPARISON_COLUMNS,
)

_OLD_VERSION = "coalesce(stored.version, '')"
_VERSION_CHANGED = "incoming IS NOT NULL AND NOT (stored.version <=> incoming.version)"
# Change message fields, as SQL expressions over a platform's stored and incoming rows.
_MESSAGE_FIELDS = {
    "namespace": "namespace",
    "name": "name",
    "host": "incoming.host",
    "old_version": _OLD_VERSION,
    "new_version": "incoming.version",
    "ready": "incoming.ready",
    "status": "incoming.status_message",
    "last_transition_time": "incoming.last_transition_time",
    "change_type": change_type(_OLD_VERSION),
}


def change_outbox(warehouse: Warehouse) -> Outbox:
    return Outbox(warehouse, "version_changes")


def read_latest_poll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the normalised deployments from the latest poll."""
    deployments = read_source(spark, source_dir, "deployments")
    # Filter on a literal timestamp so that predicate pushdown can skip files from earlier polls.
    (latest_poll_time,) = deployments.select(F.max("polled_at").cast("string")).first()
    return normalise_deployments(
        deployments.filter(
            F.col("polled_at") == F.lit(latest_poll_time).cast("timestamp_ntz")
        )
    )


def version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the platforms that are new or changed version in the latest poll, each with its JSON payload."""
    stored = INVENTORY.landed(
        read_source(spark, source_dir, "sheet_records"), "version"
    )
    changes = _build_change_messages(
        pair_latest_records(stored, read_latest_poll(spark, source_dir), PLATFORM_KEYS)
    )
    return changes.select(
        *_MESSAGE_FIELDS, json_object(*_MESSAGE_FIELDS).alias("payload")
    )


def version_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all polls, starting from the landed inventory, upsert the changes and return the history."""
    verify_sources(spark, source_dir, "deployments", "sheet_records")
    initial_versions = INVENTORY.landed(
        read_source(spark, source_dir, "sheet_records"), "version"
    )
    warehouse = Warehouse(spark, output_dir)
    polls = normalise_deployments(
        spread(read_source(spark, source_dir, "deployments"), "seq")
    )
    history_table(warehouse).upsert(detect_version_changes(polls, initial_versions))
    return read_history(warehouse)


def platform_inventory_sync(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Write the latest poll's version changes to the history and outbox, then upsert the poll into the inventory.

    Platforms missing from the poll are retained. The inventory is written last, so retrying an interrupted
    run detects the same changes. The history and outbox writes are idempotent.
    """
    verify_sources(spark, source_dir, "deployments")
    warehouse = Warehouse(spark, output_dir)
    last_update = F.coalesce(
        parse_utc_date(F.col("last_transition_time")),
        timestamp_literal(run_time).cast("date"),
    )
    latest_poll = read_latest_poll(spark, source_dir).withColumn(
        "last_update", last_update
    )
    merged = checkpoint(
        INVENTORY.merge(
            INVENTORY.stored(_read_sheet_or_empty(spark, source_dir), warehouse),
            latest_poll,
        )
    )

    changes = merged.filter(_VERSION_CHANGED).selectExpr(
        *PLATFORM_KEYS, "incoming.*", f"{_OLD_VERSION} AS previous_version"
    )
    dedup_columns = ["polled_at", "old_version", "new_version"]
    run_concurrently(
        spark,
        [
            lambda: history_table(warehouse).upsert(to_history_rows(changes)),
            lambda: change_outbox(warehouse).post(
                _build_change_messages(merged),
                PLATFORM_KEYS,
                json_object(*_MESSAGE_FIELDS),
                dedup_columns,
            ),
            lambda: INVENTORY.hand_over(warehouse, merged, run_time),
        ],
    )
    INVENTORY.save(warehouse, merged)
    return merged.selectExpr(
        *INVENTORY.columns,
        f"if({_VERSION_CHANGED}, {change_type(_OLD_VERSION)}, null) AS change_type",
    )


def _build_change_messages(paired: DataFrame) -> DataFrame:
    field_exprs = [f"{expr} AS {name}" for name, expr in _MESSAGE_FIELDS.items()]
    return paired.filter(_VERSION_CHANGED).selectExpr(
        *field_exprs, "incoming.polled_at"
    )


def _read_sheet_or_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the sheet records, or an empty DataFrame if they are missing or unreadable, so polls are still recorded."""
    try:
        verify_sources(spark, source_dir, "sheet_records")
    except JOB_FAILURES as error:
        log.warning(
            "the landed inventory is unreadable and counts as empty: %s",
            summarize_error(error),
        )
        return create_empty_df(spark, SCHEMAS["sheet_records"])
    return read_source(spark, source_dir, "sheet_records")
