"""Intermediate results that outlive any executor, kept in the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from civiclake import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that later writes cannot change the result or trigger recomputation."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk and unpersist on exit.

    Unlike checkpointing, persisting preserves partitioning information. Partitions lost with an executor
    are recomputed, so the inputs must not change while the DataFrame is in use.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def new_scratch_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique scratch path under ``parent``, which defaults to the shared checkpoint directory."""
    return f"{parent or _get_checkpoint_dir(spark)}/civiclake-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, parent: str | None = None, keep_on_failure: bool = False
) -> Iterator[str]:
    """Create a scratch directory and delete it on exit, unless the block fails and ``keep_on_failure`` is set."""
    folder = new_scratch_path(spark, parent)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    files.make_folder(spark, folder)
    succeeded = False
    try:
        yield folder
        succeeded = True
    finally:
        if succeeded or not keep_on_failure:
            file_system.delete(hadoop_path, True)


def stage(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch directory and read them back.

    Use this instead of ``checkpoint`` in iterative algorithms. A checkpoint inherits its plan's size estimate
    and every self-join squares it, so after about twenty iterations big-integer arithmetic dominates planning.
    """
    path = new_scratch_path(rows.sparkSession, folder)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="civiclake-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")
