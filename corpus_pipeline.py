"""The corpus pipeline: from raw documents to packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("jaccard_join", stages.drop_near_copies),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Set ``output_dir`` to make the run resumable."""
    return stages.run_stages(spark, STAGES, sf_dir, output_dir)
