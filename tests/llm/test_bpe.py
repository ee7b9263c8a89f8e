"""Tests for perfect hashing and for the byte-level BPE codec, using tiktoken as the reference."""

import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm.arrays import mix
from civiclake.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks
from civiclake.llm.chunks import resolve_tokenizer_path
from civiclake.llm.perfect_hash import find_seeds, lookup_slots
from civiclake.operators.bounded import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_pretoken_boundary_texts,
)
from tests.support import assert_same_rows, collect_sorted_rows


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=200))
def test_perfect_hash_is_minimal(keys):
    hashes = mix(np.array(list(keys), np.uint64))
    assert sorted(lookup_slots(hashes, find_seeds(hashes), len(keys))) == list(
        range(len(keys))
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    ranks = read_ranks(resolve_tokenizer_path(name))
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(7)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                generate_text(rng, 50_000),
                *generate_pretoken_boundary_texts(rng),
            ]
        ),
        (None, "it's"),
    ]
    codec = BytePairCodec(spark, ranks)
    round_trip_df = documents(spark, rows).withColumn("trip", codec.round_trip("text"))
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(round_trip_df, "doc_id", "trip.ids", "trip.decoded"),
        expected,
    )
    two_step_df = (
        documents(spark, rows)
        .withColumn("ids", codec.encode("text"))
        .withColumn("decoded", codec.decode("ids"))
    )
    assert_same_rows(
        collect_sorted_rows(two_step_df, "doc_id", "ids", "decoded"), expected
    )


def test_codec_handles_empty_and_invalid_input(spark):
    codec = BytePairCodec(spark, {bytes([byte]): byte for byte in range(256)})
    token_ids_df = create_literal_df(
        spark,
        list(enumerate([None, [], [104, 105], [256], [-1], [104, None]])),
        "row int, ids array<int>",
    )
    assert [
        text
        for _, text in collect_sorted_rows(
            token_ids_df.select("row", codec.decode("ids"))
        )
    ] == [b"", b"", b"hi", None, None, None]
    assert collect_sorted_rows(
        documents(spark, [(1, None)]).select(codec.encode("text"))
    ) == [([],)]
    assert collect_sorted_rows(documents(spark, []).select(codec.encode("text"))) == []
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(spark, {b"a": 0})
