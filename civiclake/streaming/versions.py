"""Maintain the platform version history from the stream of deployment polls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import day_of
from civiclake.operators.keyed import get_latest_records, anti_join
from civiclake.plans.platforms.history import (
    HISTORY_KEYS,
    OBSERVATION_COLUMNS,
    history_table,
    read_history,
    detect_version_changes,
)
from civiclake.plans.platforms.polls import PLATFORM_KEYS, normalise_deployments
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Partitioning, Warehouse
from civiclake.sources.landing import stream_source, verify_sources
from civiclake.streaming.runner import run_stream

_OBSERVATION_SCHEMA = """
    namespace string, name string, polled_at timestamp_ntz, seq bigint, version string, host string, image string
"""


class VersionTracker:
    """Applies micro-batches of observations to the version history.

    In-order observations are compared only with the platform's last known observation. A late-arriving
    observation can invalidate changes that are already recorded, so that platform's history is replayed from
    the observation log, starting on the day of the late observation. A batch retried after a restart looks
    like late data and is handled the same way.
    """

    def __init__(self, warehouse: Warehouse):
        state = warehouse.section("_state")
        self._history = history_table(warehouse)
        self._log = state.table(
            "platform_sightings", f"{_OBSERVATION_SCHEMA}, poll_day date", ["poll_day"]
        )
        self._last_known = state.keyed_table(
            "platform_versions",
            _OBSERVATION_SCHEMA,
            PLATFORM_KEYS,
            Partitioning.by_hash(PLATFORM_KEYS, buckets=8),
        )
        self._last_known.recover()

    def __call__(self, batch: DataFrame, _: int) -> None:
        observations_df = checkpoint(
            get_latest_records(batch, [*PLATFORM_KEYS, "polled_at"])
        )
        known_df = self._last_known.read().join(
            observations_df, list(PLATFORM_KEYS), "left_semi"
        )
        late_platforms_df = checkpoint(
            observations_df.join(
                known_df.selectExpr(*PLATFORM_KEYS, "polled_at AS known_at"),
                list(PLATFORM_KEYS),
            )
            .filter("polled_at <= known_at")
            .groupBy(*PLATFORM_KEYS)
            .agg(F.min(day_of("polled_at")).alias("since"))
        )
        in_order_df = observations_df.join(
            late_platforms_df, list(PLATFORM_KEYS), "left_anti"
        )
        # Replays deduplicate by platform and poll, so duplicate log rows from a retried batch are harmless.
        since, *_ = run_concurrently(
            batch.sparkSession,
            [
                lambda: late_platforms_df.agg(F.min("since")).first()[0],
                lambda: self._log.write(
                    observations_df.withColumn("poll_day", day_of("polled_at")),
                    "append",
                ),
                lambda: self._history.upsert(
                    detect_version_changes(in_order_df, known_df)
                ),
            ],
        )
        if since is not None:
            self._replay(late_platforms_df, since)
        self._last_known.upsert(
            get_latest_records(
                known_df.unionByName(observations_df),
                PLATFORM_KEYS,
                F.struct("polled_at", "seq"),
            )
        )

    def _replay(self, platforms_df: DataFrame, since: date) -> None:
        """Recompute the platforms' version changes from ``since`` onwards, and delete any that are no longer valid."""

        def filter_platforms(df: DataFrame) -> DataFrame:
            return df.join(platforms_df, list(PLATFORM_KEYS), "left_semi")

        prior_df = get_latest_records(
            filter_platforms(self._history.read(lambda day: day < since)),
            PLATFORM_KEYS,
            "polled_at",
        )
        known_df = prior_df.selectExpr(
            *PLATFORM_KEYS, "new_version AS version", "0L AS seq"
        )
        log_paths = [
            path
            for day, path in self._log.partitions().items()
            if date.fromisoformat(day) >= since
        ]
        changes_df = checkpoint(
            detect_version_changes(
                filter_platforms(self._log.read_folders(log_paths)), known_df
            )
        )
        self._history.upsert(changes_df, changed_keys=changes_df)
        recorded_df = filter_platforms(self._history.read(lambda day: day >= since))
        self._history.remove(anti_join(recorded_df, changes_df, HISTORY_KEYS))


def stream_version_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record every version change as polls arrive, starting with no known platforms, and return the history."""
    verify_sources(spark, source_dir, "deployments")
    warehouse = Warehouse(spark, output_dir)
    polls_df = normalise_deployments(
        stream_source(spark, source_dir, "deployments", files_per_batch)
    )
    run_stream(
        polls_df.select(*OBSERVATION_COLUMNS),
        VersionTracker(warehouse),
        warehouse,
        "version_history",
        every,
    )
    return read_history(warehouse)
