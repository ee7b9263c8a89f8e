"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

A single plan covers the whole corpus. It is built from the histogram of piece lengths, which has at most
``capacity`` rows. Each piece is joined to the plan on its length and its rank among pieces of that length.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from civiclake.llm.arrays import binary_array, lengths_to_offsets, concat_ranges, slices
from civiclake.llm.chunks import SLICE_BYTES, ChunkEncoder
from civiclake.llm.corpus import (
    get_shuffle_partitions,
    make_temp_column_names,
    to_utf8_bytes,
)
from civiclake.llm.memory import release_memory
from civiclake.llm.packing_plan import Placement, plan_packing
from civiclake.operators.bounded import create_literal_df
from civiclake.scratch import checkpoint

MAX_SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNKS_PER_CALL = 256


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise ``text``, append ``eos_id``, and split documents longer than ``capacity`` into full-length pieces.

    The first piece of a split document holds the remainder. Returns ``doc_id``, ``piece`` (zero-based), ``start``,
    ``length`` and ``ids`` (little-endian 32-bit integers). A null or empty text yields one piece containing only
    ``eos_id``. Rows are processed independently, even with null or duplicate ids. Other columns are ignored.
    """
    # Python workers reuse their copy of a broadcast across tasks, so the empty dict acts as a per-worker cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (*_read_tokenizer(tokenizer_path), {})
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, token_bytes, cache = tokenizer_broadcast.value
        encoder = ChunkEncoder(
            partial(_encode_chunks, Tokenizer.from_str(tokenizer_json), token_bytes),
            cache,
        )
        for batch in batches:
            for row_slice in slices(batch["text"], SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    capacity,
                )
        # Release freed memory, since the worker is idle while the executor shuffles the pieces.
        del encoder
        release_memory()

    return docs.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    ).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    keys: Sequence[str] = ("doc_id", "piece"),
    num_groups: int = 512,
    small_fraction: float = 1 / 3,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that its ``length`` tokens are packed without gaps.

    ``keys`` break ties between pieces of equal length, and duplicate rows each get their own position.
    Both outputs are null if ``length`` is null, below 1 or above ``capacity``. Existing columns with the
    output names are overwritten.
    """
    size_col, salt_col, base_rank_col, rank_col, placement_col = make_temp_column_names(
        pieces, "size", "salt", "before", "rank", "place"
    )
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    # Lengths can be heavily skewed, so rank within each salt and add the row count of the preceding salts.
    salted = checkpoint(
        pieces.withColumns(
            {
                size_col: valid_length,
                salt_col: F.pmod(
                    F.xxhash64(*keys), F.lit(get_shuffle_partitions(pieces))
                ),
            }
        )
    )
    histogram = dict(
        salted.filter(F.col(size_col) > 0).groupBy(size_col).count().collect()
    )
    placements = plan_packing(histogram, capacity, num_groups, small_fraction)
    plan = create_literal_df(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy(size_col).orderBy(salt_col)
    ) - F.col("count")
    base_ranks = (
        salted.groupBy(size_col, salt_col)
        .count()
        .select(size_col, salt_col, preceding_count.alias(base_rank_col))
    )
    rank_in_salt = (
        F.row_number().over(Window.partitionBy(size_col, salt_col).orderBy(*keys)) - 1
    )
    ranked = salted.join(base_ranks, [size_col, salt_col]).withColumn(
        rank_col, F.col(base_rank_col) + rank_in_salt
    )

    placement = F.col(placement_col)
    index = F.col(rank_col) - placement["first_rank"]
    join_condition = (
        (F.col(size_col) == placement["length"])
        & (index >= 0)
        & (index < placement["pieces"])
    )
    # The plan is safe to broadcast: its size is bounded by the capacity, regardless of the number of pieces.
    joined = ranked.join(
        F.broadcast(plan.select(F.struct("*").alias(placement_col))),
        join_condition,
        "left",
    )
    return joined.withColumns(
        {
            "sequence_id": placement["first_sequence"]
            + F.call_function("div", index, placement["per_sequence"]),
            "offset": placement["first_offset"]
            + index % placement["per_sequence"] * F.col(size_col),
        }
    ).drop(size_col, salt_col, base_rank_col, rank_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _read_tokenizer(path: str) -> tuple[str, np.ndarray]:
    """Load a byte-level tokenizer and return its JSON definition and each token's byte length, indexed by id."""
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer is not None or not is_supported:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer.no_padding()
    tokenizer.no_truncation()
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(added_token.content.encode())
    return tokenizer.to_str(), token_bytes


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: list[bytes]
) -> pa.Array:
    texts = [chunk.decode(errors="replace") for chunk in chunks]
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    ids = np.fromiter(
        chain.from_iterable(
            encode([batch])[0].ids for batch in batched(texts, _CHUNKS_PER_CALL)
        ),
        "<i4",
    )
    chunk_offsets = lengths_to_offsets([len(text.encode()) for text in texts])
    return binary_array(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), chunk_offsets)
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (doc_lengths - (piece_counts - 1) * capacity)[
        doc_indices
    ] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(ids, lengths_to_offsets(lengths)),
        }
    )
