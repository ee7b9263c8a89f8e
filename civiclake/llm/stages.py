"""Pipeline stages that turn raw documents into packed training sequences, and a runner that chains them.

A stage takes the session, the previous stage's output and the source directory. Every stage except packing
preserves its input columns, whatever their names. Edge cases are handled as documented by each operator.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import files
from civiclake.llm.chunks import resolve_tokenizer_path
from civiclake.llm.corpus import struct_excluding, read_table
from civiclake.llm.exact import mark_exact_duplicates
from civiclake.llm.jaccard import mark_near_duplicates
from civiclake.llm.packing import tokenize_and_split, pack
from civiclake.llm.quality import fit_quality_rules, score_quality
from civiclake.llm.queries import TOKENIZER_FILE
from civiclake.llm.repeats import remove_repeats
from civiclake.scratch import new_scratch_path, scratch_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Filter documents with quality rules fitted on the source's labels. Keep all if there are no labels."""
    model = fit_quality_rules(docs, read_table(spark, source_dir, "labels"))
    return _unnest_columns(
        score_quality(_nest_columns(docs), model).filter("predicted = 1"), docs
    )


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return _unnest_columns(
        mark_exact_duplicates(_nest_columns(docs)).filter("kept"), docs
    )


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and all texts without words."""
    marked_df = mark_near_duplicates(_nest_columns(docs))
    return _unnest_columns(
        marked_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and update ``n_chars``.

    Removed spans align to character boundaries. Documents that lose all their text are dropped, and null texts
    become empty strings.
    """
    trimmed_df = remove_repeats(_nest_columns(docs), whole_characters=True).filter(
        "length(kept) > 0 OR n_bytes = 0"
    )
    result_df = _unnest_columns(
        trimmed_df.withColumn("text", F.col("kept").cast("string")), docs
    )
    return (
        result_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else result_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece with its token ``ids`` and position."""
    packed_df = pack(
        tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    ).withColumn("ids_crc32", F.crc32("ids"))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    source_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet and reading it back for the next stage.

    An output is moved to its final path only once it is complete, so a rerun with the same ``output_dir`` resumes
    after the last completed stage. ``output_dir`` defaults to a new path in the shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, source_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, 1):
        path = f"{output_dir}/{stage_number}_{name}"
        if not files.exists(spark, path):
            with scratch_folder(spark, output_dir) as staging_dir:
                stage(spark, docs, source_dir).write.parquet(f"{staging_dir}/{name}")
                files.move(spark, f"{staging_dir}/{name}", path)
        docs = spark.read.parquet(path)
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that an operator's output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct_excluding(docs, "text").alias("original")
    )


def _unnest_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(
        *[
            name if name == "text" else F.col("original")[name].alias(name)
            for name in docs.columns
        ]
    )
