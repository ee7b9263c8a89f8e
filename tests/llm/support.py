"""Test helpers for generating synthetic text and document DataFrames."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.bounded import create_literal_df

_SYLLABLES = ["ka", "Lo", "mi", "ré", "tu", "sen", "ß", "or", "北", "vy"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two  words\r\n",
    "É\u00a0é 🙂 \x00 北京",
    "a" * 3000,
    "ab " * 2000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket",
    "Row",
    "group",
    "found",
    "fingerprint",
    "items",
    "starts",
    "statistics",
    "size",
    "salt",
    "rank",
    "place",
    "digest",
    "node",
    "label",
    "original",
    "totals",
    "held_out",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word replacements."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_pretoken_boundary_texts(rng: random.Random) -> list[str]:
    """Generate random strings that exercise pre-token boundaries and near misses."""
    parts = [
        *"as'lé1²,.!#-  \n\t\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000北🙂",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]


def documents(
    spark: SparkSession,
    rows: Sequence[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows.

    Adds a constant column for each name in ``CONFLICTING_COLUMN_NAMES`` and ``extra_columns``.
    """
    df = create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)}
    )


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    return all(
        row[name] == "mine"
        for row in result_df.take(3)
        for name in CONFLICTING_COLUMN_NAMES
    )


def fetch_sql_rows(query: str, source_dir: Path) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'"
        )
        return connection.sql(query).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
