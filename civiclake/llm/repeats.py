"""Cross-document substring deduplication, using maximal repeats in a distributed suffix array.

A suffix array of the whole corpus would take eight times its size, and nearly all of it would be unique.
The corpus is therefore filtered and partitioned first, in a way that preserves every repeat:

1. Every window of ``min_length`` bytes has an anchor, and a single lookup finds the anchors shared by multiple rows.
   An anchor with more than one preceding context is a *head*.
2. The span from a head to the next head or unshared anchor is a *piece*. Identical windows trace back to
   the same head, so partitioning pieces by head colocates all occurrences of a repeat in one task.
3. That task sorts the suffixes that can start a repeat, traverses their longest common prefix (LCP) interval tree,
   and sends each left-diverse interval back to all its occurrences.

Identical pieces are deduplicated within each bucket before the shuffle. An anchor with many *distinct* contexts,
such as one at the edge of a passage found in a third of all documents, is a hot key (``_CROWDED``). To avoid skew,
each of its windows becomes a separate piece and is partitioned by content, which spreads them over all tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.llm import buckets
from civiclake.llm.anchors import (
    MAX_WINDOW,
    MIN_WINDOW,
    Segments,
    count_anchor_positions,
    find_segments,
)
from civiclake.llm.arrays import (
    Groups,
    binary_array,
    sliding_uint64,
    flatten,
    hash_spans,
    hash_windows,
    mix,
    lengths_to_offsets,
    concat_ranges,
    records,
)
from civiclake.llm.buckets import (
    decode_replies,
    apply_per_bucket,
    decode_payloads,
    build_replies,
    build_messages,
    hash_to_shard,
    cogroup_with_replies,
)
from civiclake.llm.corpus import struct_excluding, to_utf8_bytes
from civiclake.llm.suffix_array import DIVERSE, find_maximal_repeats, build_suffix_array

MIN_LENGTH = 50
HOT_ANCHOR_THRESHOLD = 256
BUCKET_BYTES = 4 << 20

_UNIQUE, _SHARED, _HEAD, _CROWDED = range(4)
# Some shared anchors are sampled as heads by hash, at a rate that grows with how often they are sent. This limits a
# piece to tens of kilobytes in its task, copies included, until pieces are down to about sixteen anchors long.
_LOTS, _MOST_WINNING_LOTS = 4096, 256
_SPANS_PER_SLICE = 1 << 15
# Sentinel ``sender`` of the metadata row that a bucket sends to itself to record the positions of its pieces.
_METADATA_PIECE_ID = -1

# The low bits of ``approach`` are replaced by a multiple-rows flag and the log2 of the anchor's distinct context count.
_ANCHOR_DTYPE = np.dtype([("key", "<u4"), ("approach", "<u8")])
_SEVERAL_ROWS = 16
_LOG_SURROUNDINGS = 15
_TALLY_BITS = 5
_SPAN_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4"), ("crowded", "?")])
_REPEAT_DTYPE = np.dtype(
    [
        ("piece", "<i4"),
        ("offset", "<i2"),
        ("length", "<i4"),
        ("first_doc", "<i8"),
        ("copies", "<i8"),
    ]
)

_PIECES_SCHEMA = "bucket int, sender int, piece int, payload binary, first_doc bigint, last_doc bigint, copies bigint"
_GROUPS_SCHEMA = "repeat_id bigint, length bigint, n_occurrences bigint, first_doc_id bigint, doc_id bigint, start bigint"
_DEDUPLICATED_SCHEMA = (
    "n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
)


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes shared by multiple documents.

    Returns ``repeat_id`` (a content hash), ``length``, ``n_occurrences``, ``first_doc_id``, ``doc_id`` and the byte
    offset ``start``. A repeat is split into overlapping parts where another repeat joins it or its copies total tens
    of kilobytes, and into single windows where it has more than ``crowd`` contexts. Splitting does not change which
    bytes are covered. Nulls and duplicate ids are handled as in ``remove_repeats``, and other columns are ignored.
    """
    return _apply_with_repeats(
        docs.select("doc_id", "text"),
        min_length,
        crowd,
        bucket_bytes,
        _list_occurrences,
        _GROUPS_SCHEMA,
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur in a document with a smaller ``doc_id``.

    Replaces ``text`` with ``n_bytes``, the ``kept`` bytes and the ``removed`` spans, overwriting any columns with those
    names. With ``whole_characters``, removed spans extend to character boundaries so ``kept`` stays valid UTF-8.

    Null text is treated as empty, and texts are never truncated. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. ``crowd`` (the hot-anchor threshold) and
    ``bucket_bytes`` only affect partitioning, not the result.
    """
    input_df = docs.drop("n_bytes", "kept", "removed")
    schema = StructType.fromDDL(_DEDUPLICATED_SCHEMA).add(
        "row", input_df.drop("text").schema
    )
    deduplicated_df = _apply_with_repeats(
        input_df,
        min_length,
        crowd,
        bucket_bytes,
        partial(_remove_repeated_spans, whole_characters),
        schema,
    )
    return deduplicated_df.select("row.*", "n_bytes", "kept", "removed")


class _Bucket:
    """A bucket's texts concatenated into one byte array, sorted so that every pass sees the same order."""

    def __init__(self, group: pa.Table, window: int):
        self.rows = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        self.data, self.offsets = flatten(buckets.decompress_texts(self.rows["text"]))
        self.loads = sliding_uint64(self.data)

    def segments(self) -> Segments:
        starts = self.offsets[:-1]
        ends = np.where(
            self.rows["doc_id"].is_valid().to_numpy(), self.offsets[1:], starts
        )
        return find_segments(self.loads, starts, ends, self.window)

    def pieces(
        self, spans: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, Groups]:
        """Return each piece's span index, start and length, and the pieces grouped by content hash."""
        counts = np.where(spans["crowded"], spans["windows"], 1)
        lengths = np.repeat(
            np.where(spans["crowded"], 0, spans["windows"] - 1) + self.window, counts
        )
        starts = concat_ranges(spans["start"], counts)
        return (
            np.repeat(np.arange(len(spans)), counts),
            starts,
            lengths,
            Groups(self.hashes(starts, lengths)),
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        batches = [
            slice(offset, offset + _SPANS_PER_SLICE)
            for offset in range(0, len(starts) + 1, _SPANS_PER_SLICE)
        ]
        return np.concatenate(
            [
                mix(hash_spans(self.loads, starts[batch], lengths[batch]))
                for batch in batches
            ]
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _apply_with_repeats(
    docs: DataFrame,
    window: int,
    crowd: int,
    bucket_bytes: int,
    func: Callable[[_Bucket, np.ndarray, np.ndarray], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Call ``func`` with each bucket, the start offsets of the repeats in its texts, and the repeat records."""
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"min_length must be between {MIN_WINDOW} and {MAX_WINDOW}")

    def process_bucket(group: pa.Table, parcels: pa.Table) -> pa.Table:
        bucket = _Bucket(group, window)
        repeats = decode_payloads(parcels[1:], _REPEAT_DTYPE)
        _, starts, _, pieces = bucket.pieces(decode_payloads(parcels[:1], _SPAN_DTYPE))
        occurrences = np.repeat(repeats, pieces.sizes[repeats["piece"]])
        return func(
            bucket,
            starts[pieces.members(repeats["piece"])] + occurrences["offset"],
            occurrences,
        )

    shards = buckets.estimate_bucket_count(docs, bucket_bytes)
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        to_utf8_bytes("text").alias("text"),
        struct_excluding(docs, "text").alias("row"),
    )
    bucketed_df = buckets.assign_balanced_buckets(input_df, shards, bucket_bytes)
    texts = bucketed_df.mapInArrow(_compress_texts, bucketed_df.schema)
    roles = apply_per_bucket(
        apply_per_bucket(texts, partial(_send_anchors, window, shards)),
        partial(_classify_anchors, crowd),
    )
    pieces = cogroup_with_replies(
        texts, roles, partial(_send_pieces, window, shards), _PIECES_SCHEMA
    )
    return cogroup_with_replies(
        texts,
        apply_per_bucket(pieces, partial(_find_repeats, window)),
        process_bucket,
        schema,
    )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(
            batch.schema.get_field_index("text"),
            "text",
            buckets.compress_texts(batch["text"]),
        )


def _send_anchors(window: int, shards: int, group: pa.Table) -> pa.Table:
    bucket = _Bucket(group, window)
    segments = bucket.segments()
    anchors = Groups(segments.anchor)
    is_duplicate = anchors.spread(anchors.sizes > 1)
    content_groups = Groups(
        bucket.hashes(
            segments.start[is_duplicate], segments.windows[is_duplicate] + window - 1
        )
    )
    is_duplicate[content_groups.reduce(np.minimum, np.flatnonzero(is_duplicate))] = (
        False
    )
    n_contexts = anchors.reduce(np.add, ~is_duplicate)

    left_context = np.where(
        anchors.differ(segments.approach),
        0,
        anchors.reduce(np.minimum, segments.approach),
    )
    packed_stats = anchors.differ(segments.text) * _SEVERAL_ROWS + np.minimum(
        np.frexp(n_contexts)[1] - 1, _LOG_SURROUNDINGS
    )
    requests = records(
        _ANCHOR_DTYPE,
        anchors.keys,
        left_context >> _TALLY_BITS << _TALLY_BITS | packed_stats.astype(np.uint64),
    )
    return build_messages(group, hash_to_shard(anchors.keys, shards), requests)


def _classify_anchors(crowd: int, parcels: pa.Table) -> pa.Table:
    requests = decode_payloads(parcels, _ANCHOR_DTYPE)
    anchors = Groups(requests["key"].copy())
    left_context = requests["approach"] >> _TALLY_BITS
    packed_stats = requests["approach"].astype(np.uint8)
    is_shared = (anchors.sizes > 1) | (
        anchors.reduce(np.bitwise_or, packed_stats) & _SEVERAL_ROWS > 0
    )
    approx_contexts = anchors.reduce(
        np.add, np.int64(1) << (packed_stats & _LOG_SURROUNDINGS)
    )
    is_hot = approx_contexts - anchors.sizes > crowd
    is_sampled = anchors.keys % _LOTS < np.minimum(approx_contexts, _MOST_WINNING_LOTS)
    is_head = (
        anchors.differ(left_context)
        | (anchors.reduce(np.minimum, left_context) == 0)
        | is_sampled
    )
    roles = np.select(
        [~is_shared, is_hot, is_head], [_UNIQUE, _CROWDED, _HEAD], _SHARED
    )
    return build_replies(parcels, anchors.spread(roles.astype(np.uint8)))


def _send_pieces(
    window: int, shards: int, group: pa.Table, replies: pa.Table
) -> pa.Table:
    bucket = _Bucket(group, window)
    segments = bucket.segments()
    anchors = Groups(segments.anchor)
    spans, heads = _merge_segments(
        segments,
        anchors.spread(
            decode_replies(hash_to_shard(anchors.keys, shards), replies, np.uint8)
        ),
    )
    span_idx, starts, lengths, pieces = bucket.pieces(spans)

    first_idx = pieces.reduce(np.minimum, np.arange(len(starts)))
    partition_keys = np.where(
        spans["crowded"][span_idx[first_idx]], pieces.keys, heads[span_idx[first_idx]]
    )
    doc_ids = bucket.doc_ids[bucket.rows_at(starts)]
    text = bucket.data.tobytes()
    piece_slices = map(
        slice, starts[first_idx].tolist(), (starts + lengths)[first_idx].tolist()
    )
    messages = pa.table(
        {
            "bucket": hash_to_shard(partition_keys, shards),
            "sender": pa.repeat(group["bucket"][0], len(first_idx)),
            "piece": np.arange(len(first_idx), dtype=np.int32),
            "payload": pa.array(map(text.__getitem__, piece_slices), pa.binary()),
            "first_doc": pieces.reduce(np.minimum, doc_ids),
            "last_doc": pieces.reduce(np.maximum, doc_ids),
            "copies": pieces.sizes,
        }
    )
    metadata_row = {
        "bucket": group["bucket"][0].as_py(),
        "sender": _METADATA_PIECE_ID,
        "payload": spans.tobytes(),
    }
    return pa.concat_tables(
        [messages, pa.Table.from_pylist([metadata_row], messages.schema)]
    )


def _merge_segments(
    segments: Segments, roles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive segments that are hot or form one piece; return the spans and the first anchor of each."""
    base_roles = np.where(roles == _HEAD, _SHARED, roles)
    run_starts = np.flatnonzero(
        (roles == _HEAD)
        | (segments.approach == 0)
        | (base_roles != np.roll(base_roles, 1))
    )
    n_windows = np.add.reduceat(segments.windows, run_starts)
    is_shared = roles[run_starts] != _UNIQUE
    run_starts = run_starts[is_shared]
    return (
        records(
            _SPAN_DTYPE,
            segments.start[run_starts],
            n_windows[is_shared],
            roles[run_starts] == _CROWDED,
        ),
        segments.anchor[run_starts],
    )


def _find_repeats(window: int, group: pa.Table) -> pa.Table:
    is_metadata = group["sender"].to_numpy() == _METADATA_PIECE_ID
    rows = group.filter(~is_metadata)
    encoded = rows["payload"].combine_chunks().dictionary_encode()
    content_groups = Groups(encoded.indices.to_numpy())
    first_doc, last_doc, copies = (
        content_groups.reduce(ufunc, rows[name].to_numpy())
        for ufunc, name in (
            (np.minimum, "first_doc"),
            (np.maximum, "last_doc"),
            (np.add, "copies"),
        )
    )
    lengths, sizes, piece_idx, piece_offsets = _find_maximal_repeats(
        encoded.dictionary, first_doc < last_doc, window
    )

    def aggregate_by_repeat(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            ufunc.reduceat(values[piece_idx], lengths_to_offsets(sizes)[:-1]), sizes
        )

    min_doc_ids = aggregate_by_repeat(np.minimum, first_doc)
    repeats = records(
        _REPEAT_DTYPE,
        piece_idx,
        piece_offsets,
        np.repeat(lengths, sizes),
        min_doc_ids,
        aggregate_by_repeat(np.add, copies),
    )
    repeats = repeats[min_doc_ids < aggregate_by_repeat(np.maximum, last_doc)]
    row_idx = content_groups.members(repeats["piece"])
    repeats = np.repeat(repeats, content_groups.sizes[repeats["piece"]])
    repeats["piece"] = rows["piece"].to_numpy()[row_idx]
    messages = build_messages(group, rows["sender"].to_numpy()[row_idx], repeats)
    return pa.concat_tables(
        [
            messages,
            group.filter(is_metadata)
            .select(messages.column_names)
            .cast(messages.schema),
        ]
    )


def _find_maximal_repeats(
    pieces: pa.Array, in_multiple_docs: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each repeat's length and occurrence count, and each occurrence's piece index and offset in that piece."""
    data, offsets = flatten(pieces)
    # From its head onward, a piece matches every piece it shares a window with, so no repeat can start later.
    counts = np.minimum(np.diff(offsets) - window + 1, count_anchor_positions(window))
    # A piece found in multiple documents is added twice, so that it forms an LCP interval with itself.
    piece_idx = np.concatenate(
        [np.repeat(np.arange(len(pieces)), counts), np.flatnonzero(in_multiple_docs)]
    )
    piece_offsets = np.concatenate(
        [concat_ranges(0, counts), np.zeros(in_multiple_docs.sum(), np.int64)]
    )
    starts = offsets[piece_idx] + piece_offsets
    prev_bytes = np.where(piece_offsets > 0, data[starts - 1].astype(np.int16), DIVERSE)

    # Skip sorting suffixes whose first window always follows the same byte: they are in no left-diverse interval.
    prefix_groups = Groups(hash_windows(sliding_uint64(data), starts, window))
    is_left_diverse = prefix_groups.differ(prev_bytes) | (
        prefix_groups.reduce(np.minimum, prev_bytes) == DIVERSE
    )
    candidates = np.flatnonzero(
        prefix_groups.spread(is_left_diverse & (prefix_groups.sizes > 1))
    )

    suffix_slices = map(
        slice, starts[candidates].tolist(), offsets[piece_idx[candidates] + 1].tolist()
    )
    order, lcp = build_suffix_array(
        list(map(data.tobytes().__getitem__, suffix_slices))
    )
    candidates = candidates[order]
    lengths, interval_starts, interval_ends = (
        np.array(
            find_maximal_repeats(lcp, prev_bytes[candidates].tolist(), window), np.int64
        )
        .reshape(-1, 3)
        .T
    )
    occurrences = candidates[
        concat_ranges(interval_starts, interval_ends - interval_starts)
    ]
    is_original = occurrences < counts.sum()
    sizes = np.diff(
        lengths_to_offsets(is_original)[
            lengths_to_offsets(interval_ends - interval_starts)
        ]
    )
    return (
        lengths,
        sizes,
        piece_idx[occurrences[is_original]],
        piece_offsets[occurrences[is_original]],
    )


def _list_occurrences(
    bucket: _Bucket, starts: np.ndarray, repeats: np.ndarray
) -> pa.Table:
    row_idx = bucket.rows_at(starts)
    lengths = repeats["length"].astype(np.int64)
    return pa.table(
        {
            "repeat_id": bucket.hashes(starts, lengths).view(np.int64),
            "length": lengths,
            "n_occurrences": repeats["copies"].copy(),
            "first_doc_id": repeats["first_doc"].copy(),
            "doc_id": bucket.doc_ids[row_idx],
            "start": starts - bucket.offsets[row_idx],
        }
    )


def _remove_repeated_spans(
    whole_characters: bool, bucket: _Bucket, starts: np.ndarray, repeats: np.ndarray
) -> pa.Table:
    duplicate_idx = np.flatnonzero(
        bucket.doc_ids[bucket.rows_at(starts)] > repeats["first_doc"]
    )
    duplicate_idx = duplicate_idx[np.argsort(starts[duplicate_idx])]
    starts, ends = (
        starts[duplicate_idx],
        starts[duplicate_idx] + repeats["length"][duplicate_idx],
    )
    row_idx = bucket.rows_at(starts)
    if whole_characters:
        is_continuation_byte = np.append(bucket.data >> 6 == 2, False)
        is_continuation_byte[bucket.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    is_new_span = (starts > np.roll(np.maximum.accumulate(ends), 1)) | (
        np.diff(row_idx, prepend=-1) > 0
    )
    run_starts = np.flatnonzero(is_new_span)
    starts = starts[run_starts]
    ends = np.maximum.reduceat(ends, run_starts)
    row_idx = row_idx[run_starts]
    list_offsets = np.searchsorted(row_idx, np.arange(len(bucket.offsets)))
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(bucket.data)]]
    )
    kept_bytes = bucket.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    spans = pa.StructArray.from_arrays(
        [starts - bucket.offsets[row_idx], ends - bucket.offsets[row_idx]],
        ["start", "end"],
    )
    return pa.table(
        {
            "n_bytes": np.diff(bucket.offsets),
            "kept": binary_array(
                kept_bytes,
                bucket.offsets - lengths_to_offsets(ends - starts)[list_offsets],
            ),
            "removed": pa.ListArray.from_arrays(
                pa.array(list_offsets, pa.int32()), spans
            ),
            "row": bucket.rows["row"],
        }
    )
