"""Tests that JSON parsing preserves text on executors whose default charset is not UTF-8."""

import json
import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civiclake.functions import charset, variants
from civiclake.operators.bounded import create_literal_df
from tests.support import collect_sorted_rows

# Synthetic strings chosen to resemble the escape sequences used to encode them.
TEXTS = ["é", "🌍 ~", "~u00e9", "\\u00e9", "\\é", 'a "ß"\n', ""]


def test_escaped_json_is_ascii_and_round_trips(spark, monkeypatch):
    monkeypatch.setattr(charset, "garbles_variants", lambda: True)
    cases = [
        (text, json.dumps({text: text}, ensure_ascii=ascii_only))
        for text in TEXTS
        for ascii_only in (True, False)
    ]
    df = create_literal_df(spark, cases, "text string, document string")
    assert all(
        escaped.isascii()
        for (escaped,) in df.select(
            charset.escape_for_variant(F.col("document"))
        ).collect()
    )
    members_df = df.select(
        "text", F.explode(variants.parse("document", variants.OBJECT))
    )
    actual = collect_sorted_rows(
        members_df.withColumn("value", variants.as_text(F.col("value")))
    )
    assert actual == sorted((text, text, text) for text, _ in cases)


@pytest.mark.parametrize("garbles", [False, True])
def test_json_serialization_is_charset_independent(spark, monkeypatch, garbles):
    monkeypatch.setattr(charset, "garbles_variants", lambda: garbles)
    df = create_literal_df(
        spark, [('{"a": [{"z": 2.0, "b": 1.50, "c": "é"}]}',)], "document string"
    )
    parsed_df = df.select(
        variants.parse_members("document", {"a": "string"}).alias("members"),
        variants.extract_member_text("document", "a").alias("member"),
        variants.as_json(variants.get_path(variants.parse("document"), "$.a")).alias(
            "value"
        ),
    )
    assert collect_sorted_rows(parsed_df, "members.a", "member", "value") == [
        ('[{"b":1.5,"c":"é","z":2}]',) * 3
    ]


def test_non_ascii_labels_are_preserved_in_c_locale(landing, tmp_path):
    landing.add(
        "web_reports",
        [{"body": [{"label": text} for text in TEXTS]}],
        report_day=date(2025, 1, 1),
    )
    command = [
        "report_tree_flatten",
        "--source",
        landing.path,
        "--output",
        str(tmp_path),
    ]
    subprocess.run(
        [sys.executable, "-m", "civiclake", *command],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"LC_ALL": "C"},
        check=True,
        timeout=300,
    )
    assert sorted(
        pq.read_table(tmp_path / "report_tree_flatten")["label"].to_pylist()
    ) == sorted(TEXTS)
