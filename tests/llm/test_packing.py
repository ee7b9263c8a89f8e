"""Tests for linear grouping, document splitting and sequence packing."""

import bisect
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civiclake.llm import queries
from civiclake.llm.chunks import resolve_tokenizer_path
from civiclake.llm.packing import assemble_sequences, tokenize_and_split, pack
from civiclake.llm.packing_plan import build_linear_groups, plan_packing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    generate_pretoken_boundary_texts,
)
from tests.support import assert_same_rows, collect_sorted_rows


def count_gapless_sequences(placements, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def expand_placements(plan):
    return [
        (
            run.first_sequence + index // run.per_sequence,
            run.first_offset + index % run.per_sequence * run.length,
            run.length,
        )
        for run in plan
        for index in range(run.pieces)
    ]


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 60)),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.3]),
)
def test_plan_places_every_piece_once(histogram, num_groups, small_share):
    placements = expand_placements(plan_packing(histogram, 40, num_groups, small_share))
    count_gapless_sequences(placements, 40)
    assert Counter(length for *_, length in placements) == histogram


def test_groups_have_equal_cardinality_and_round_up():
    groups = build_linear_groups({9: 1, 8: 4, 6: 2, 5: 2}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 2), (6, 1)],
        6: [(6, 1), (5, 2)],
    }


def test_plan_outperforms_best_fit_decreasing_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert best_fit_decreasing(Counter(histogram).elements(), 100) == 1100
    assert (
        count_gapless_sequences(
            expand_placements(plan_packing(histogram, 100, 5, 0.1)), 100
        )
        == 900
    )


def test_plan_size_is_bounded_for_large_corpus():
    plan = plan_packing(
        {length: 10**10 // length for length in range(1, 257)}, 256, 32, 0.25
    )
    assert len(plan) < 2000 and sum(run.pieces for run in plan) == sum(
        10**10 // length for length in range(1, 257)
    )


def test_pieces_match_reference_tokenizer_and_pack_without_gaps(spark):
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    rng = random.Random(8)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                " a" * 127,
                generate_text(rng, 9000),
                *generate_pretoken_boundary_texts(rng),
            ]
        )
    )
    rows += [rows[20], (None, "nameless")]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )

    packed_df = pack(
        tokenize_and_split(
            documents(spark, rows, "length"), tokenizer_path, capacity=64
        ),
        capacity=64,
    )
    assert_same_rows(
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids"),
        expected,
    )
    count_gapless_sequences(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 64
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[sequence_id].startswith(token_ids, 4 * offset)
        for sequence_id, offset, token_ids in collect_sorted_rows(
            packed_df, "sequence_id", "offset", "ids"
        )
    )


def test_invalid_lengths_get_null_placement(spark):
    pieces_df = documents(
        spark, [(None, ""), (0, ""), (3, ""), (9, "")], "offset"
    ).selectExpr("*", "doc_id AS length")
    packed_df = pack(pieces_df, capacity=8, keys=["doc_id"])
    assert collect_sorted_rows(packed_df, "length", "sequence_id", "offset") == [
        (None, None, None),
        (0, None, None),
        (3, 0, 0),
        (9, None, None),
    ]
    assert preserves_conflicting_columns(packed_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            pack(
                tokenize_and_split(
                    documents(spark, []), resolve_tokenizer_path(queries.TOKENIZER_FILE)
                )
            )
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_sample_needs_no_more_sequences_than_best_fit(spark, samples):
    placements = collect_sorted_rows(
        queries.packed_pieces(spark, str(samples / "sf0.01")),
        "sequence_id",
        "offset",
        "length",
    )
    assert count_gapless_sequences(placements, 2048) <= best_fit_decreasing(
        [length for *_, length in placements], 2048
    )
