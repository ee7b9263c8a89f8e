"""Platform version change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.dates import truncate_to_minute
from civiclake.operators.keyed import get_latest_records
from civiclake.plans.platforms.polls import PLATFORM_KEYS
from civiclake.sinks.tables import KeyedTable, Partitioning, Warehouse

HISTORY_KEYS = (*PLATFORM_KEYS, "update_date", "previous_version", "new_version")
HISTORY_SCHEMA = """
    namespace string, name string, update_date timestamp_ntz, previous_version string, new_version string,
    host string, image string, change_type string, polled_at timestamp_ntz
"""
OBSERVATION_COLUMNS = (*PLATFORM_KEYS, "polled_at", "seq", "version", "host", "image")


def history_table(warehouse: Warehouse) -> KeyedTable:
    """Return the ``version_history`` table, partitioned by day so that upserting a poll rewrites one partition."""
    return warehouse.keyed_table(
        "version_history",
        HISTORY_SCHEMA,
        HISTORY_KEYS,
        Partitioning.by_day("update_date"),
    )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read the version history without ``polled_at``, which is only used to order changes within a minute."""
    return history_table(warehouse).read().drop("polled_at")


def change_type(previous_version: str) -> str:
    """Return a SQL expression for the change type: ``new`` if there was no previous version, else ``updated``."""
    return f"if({previous_version} = '', 'new', 'updated')"


def to_history_rows(changes: DataFrame) -> DataFrame:
    """Convert observations with a ``previous_version`` column to history rows.

    ``update_date`` comes from the poll time rather than the run time, so reprocessing produces the same key.
    """
    return changes.withColumn(
        "update_date", truncate_to_minute("polled_at")
    ).selectExpr(
        *PLATFORM_KEYS,
        "update_date",
        "previous_version",
        "version AS new_version",
        "host",
        "image",
        f"{change_type('previous_version')} AS change_type",
        "polled_at",
    )


def detect_version_changes(
    observations: DataFrame, initial_versions: DataFrame
) -> DataFrame:
    """Detect version changes across polls, starting from each platform's ``version`` in ``initial_versions``.

    The initial versions are treated as the earliest poll. Each poll is first deduplicated by platform,
    keeping the highest ``seq``, so a platform's window has at most one row per poll.
    """
    baseline = initial_versions.select(*PLATFORM_KEYS, "version", "seq")
    polls = get_latest_records(
        observations.select(*OBSERVATION_COLUMNS).unionByName(
            baseline, allowMissingColumns=True
        ),
        [*PLATFORM_KEYS, "polled_at"],
    )
    changes = (
        polls.withColumn(
            "previous_version",
            F.expr(
                "lag(version) OVER (PARTITION BY namespace, name ORDER BY polled_at NULLS FIRST)"
            ),
        )
        .filter("polled_at IS NOT NULL AND NOT (previous_version <=> version)")
        .fillna("", "previous_version")
    )
    return get_latest_records(to_history_rows(changes), HISTORY_KEYS, "polled_at")
