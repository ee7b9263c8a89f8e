"""Tests for the corpus pipeline and each of its stages, using synthetic documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from civiclake.llm.chunks import resolve_tokenizer_path
from civiclake.llm.corpus import SCHEMAS
from civiclake.llm.queries import TOKENIZER_FILE
from civiclake.llm.stages import run_stages
from civiclake.operators.bounded import create_literal_df
from tests.llm.support import (
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import Stopped, assert_same_rows, collect_sorted_rows

LONG_TEXT = generate_text(random.Random(13), 20_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (4, LONG_TEXT),
    (4, LONG_TEXT),
    (None, "nameless"),
]
EXPECTED_EDGE_CASE_ROWS = {
    "quality_classifier": EDGE_CASE_ROWS,
    "exact_dedup": [(2, ""), (4, LONG_TEXT), (None, "nameless")],
    "jaccard_join": [(1, None), (2, ""), (3, LONG_TEXT), (None, "nameless")],
    "suffix_array_dedup": [(1, ""), (2, ""), (3, LONG_TEXT), (None, "nameless")],
}


def write_source(spark, source_dir, texts, label_rows):
    rows = [(doc_id, text, "xx", None, len(text)) for doc_id, text in texts.items()]
    create_literal_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    create_literal_df(spark, label_rows, SCHEMAS["labels"]).write.parquet(
        f"{source_dir}/labels.parquet"
    )
    return str(source_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(14)
    # Simulate low-quality documents by inserting symbols into prose.
    texts = {
        doc_id: generate_text(rng, 150).replace(" ", " " if doc_id % 2 else "$$ ")
        for doc_id in range(40)
    }
    unique_text = generate_text(rng, 150)
    texts |= {
        50: texts[1],
        51: replace_random_words(rng, texts[3], 1),
        52: f"{unique_text}.{texts[5][:200]}",
    }
    source_dir = write_source(
        spark, tmp_path, texts, [(doc_id, doc_id % 2, 0) for doc_id in range(30)]
    )
    packed_df = corpus_pipeline.run(spark, source_dir, str(tmp_path / "out"))

    expected = {doc_id: texts[doc_id] for doc_id in [*range(3, 40, 2), 50]} | {
        52: f"{unique_text}."
    }
    decode = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE)).decode
    assert {
        doc_id: decode(np.frombuffer(token_ids, "<u4")[:-1])
        for doc_id, token_ids in collect_sorted_rows(packed_df, "doc_id", "ids")
    } == expected
    deduped_df = spark.read.parquet(str(tmp_path / "out" / "4_suffix_array_dedup"))
    assert collect_sorted_rows(deduped_df) == [
        (doc_id, text, "xx", None, len(text)) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    docs_df = documents(
        spark, EDGE_CASE_ROWS, "kept", "score", "component_id", "n_bytes", "length"
    )
    result_df = stage(spark, docs_df, write_source(spark, tmp_path, {}, []))
    if name in EXPECTED_EDGE_CASE_ROWS:
        assert_same_rows(
            collect_sorted_rows(result_df, "doc_id", "text"),
            EXPECTED_EDGE_CASE_ROWS[name],
        )
        assert result_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
            result_df
        )
    else:
        assert_same_rows(
            collect_sorted_rows(result_df.filter("piece = 0"), "doc_id"),
            [row[:1] for row in EDGE_CASE_ROWS],
        )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_source(spark, tmp_path, {}, []))
        )
        == []
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    def append_exclamation_mark(_, docs_df, __):
        return docs_df.withColumn("text", F.concat("text", F.lit("!")))

    def simulate_crash(*_):
        raise Stopped

    source_dir = write_source(spark, tmp_path, {1: "hi"}, [])
    output_dir = str(tmp_path / "out")
    with pytest.raises(Stopped):
        run_stages(
            spark,
            [("first", append_exclamation_mark), ("second", simulate_crash)],
            source_dir,
            output_dir,
        )
    assert collect_sorted_rows(
        run_stages(
            spark,
            [("first", simulate_crash), ("second", append_exclamation_mark)],
            source_dir,
            output_dir,
        ),
        "text",
    ) == [("hi!!",)]
