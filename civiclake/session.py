"""SparkSession setup for the CLI, and a helper for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Settings the jobs require in every session, including externally created ones.
REQUIRED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Accept JSON objects with duplicate keys; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Prevent long-running streams from accumulating a checkpoint per micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that write many tables concurrently would thrash the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cap file listing parallelism. By default, Spark launches one task per daily partition on large tables.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Skip .crc sidecar files on the local file system. Parquet has its own checksums.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "civiclake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_missing_settings(spark: SparkSession) -> None:
    """Apply the required settings to a session without overriding explicitly configured values."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same settings as ``spark`` and case-sensitive column resolution."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, "spark.sql.caseSensitive": "true"}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones do not leave executors idle.

    Waits for all actions to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
