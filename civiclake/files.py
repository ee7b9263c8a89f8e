"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those Spark treats as hidden; empty if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Recursively list the size in bytes of each file Spark would read under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    sizes = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            sizes += (
                list_data_file_sizes(spark, f"{folder}/{name}")
                if status.isDirectory()
                else [status.getLen()]
            )
    return sizes


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Never overwrites an existing ``target``."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def concat_text_files(
    spark: SparkSession, paths: Sequence[str], new_folder: str
) -> str:
    """Concatenate text files in path order and return the resulting file's path. Each input must end with a newline.

    A single task copies the files into ``new_folder`` one at a time, without parsing them.
    If there is only one input, its path is returned as is.
    """
    if len(paths) == 1:
        return paths[0]
    files_df = spark.read.text(list(paths), wholetext=True).select(
        "_metadata.file_path", "value"
    )
    # Drop the trailing newline, because the text writer appends one to every value.
    merged_df = (
        files_df.coalesce(1)
        .sortWithinPartitions("file_path")
        .selectExpr("left(value, length(value) - 1)")
    )
    merged_df.write.option("maxRecordsPerFile", 0).text(new_folder)
    (file_name,) = list_names(spark, new_folder)
    return f"{new_folder}/{file_name}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
