"""Order MinHash: document fingerprints that track edit distance, using only built-in Spark functions.

Standard MinHash treats a text as a set, so it cannot detect reordered or repeated paragraphs. Order MinHash
tags each k-mer (``k`` consecutive tokens) with its occurrence number, so repetitions affect the result. Each
signature slot selects the few tagged k-mers with the smallest hashes and hashes them *in text order*, so two
texts match on a slot only if they share those k-mers in the same order.

A single hash assigns k-mers to slots and ranks them within each slot, so the cost does not grow with the
number of slots. All work uses per-row arrays: k-mers are never exploded into rows, and there is no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import null_to_empty
from civiclake.llm.corpus import make_temp_column_names

# Words are split into tokens of up to eight characters. Thai, Lao, kana and Chinese use one token per character.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,8}}|[{_UNSPACED_SCRIPT_RANGES}]"

# A slot is encoded as its id in the high bits, followed by this many bits of its tuple hash.
_TUPLE_BITS = 32

# A k-mer is packed into one integer (hash in the high bits, position in the low bits), so it sorts by both.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Binary search steps on the fast path, which covers most repeats because their occurrence numbers are small.
_FEW_BITS = 4


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    k: int = 2,
    tuple_size: int = 2,
    slot_bits: int = 7,
) -> DataFrame:
    """Add an Order MinHash signature with one hex value per non-empty slot, out of ``2 ** slot_bits`` slots.

    Texts are never truncated, and identical texts get identical fingerprints. A text with fewer than ``k`` tokens
    is treated as a single k-mer. Null, empty and blank texts get an empty fingerprint. An existing ``output``
    column is overwritten; other columns and duplicate rows are preserved.
    """
    if k < 1 or tuple_size < 1 or not 1 <= slot_bits <= 12:
        raise ValueError(
            "k and tuple_size must be positive, and slot_bits between 1 and 12"
        )
    (items_col,) = make_temp_column_names(docs.withColumn(output, F.lit(None)), "items")
    items = F.col(items_col)

    def hash_kmer(_: Column, position: Column) -> Column:
        return _pack_position(
            F.xxhash64(*[F.get(items, position + offset) for offset in range(k)]),
            position,
        )

    def tag_occurrence(kmer: Column, index: Column) -> Column:
        """Rehash a repeated k-mer with its occurrence number.

        Equal k-mers are adjacent and in text order, so a binary search counts the prior occurrences.
        """

        def binary_search_step(acc: Column, step: Column) -> Column:
            return F.when(
                _high_bits_match(kmer, F.get(items, index - acc - step)), acc + step
            ).otherwise(acc)

        def count_prior(bits: int) -> Column:
            return F.aggregate(
                F.lit([1 << bit for bit in reversed(range(bits))]),
                F.lit(0),
                binary_search_step,
            )

        is_frequent = _high_bits_match(kmer, F.get(items, index - (1 << _FEW_BITS)))
        occurrence = F.when(is_frequent, count_prior(_POSITION_BITS)).otherwise(
            count_prior(_FEW_BITS)
        )
        rehashed = _pack_position(
            F.xxhash64(F.shiftright(kmer, _POSITION_BITS), occurrence),
            kmer.bitwiseAND(_POSITION_MASK),
        )
        return F.when(
            _high_bits_match(kmer, F.get(items, index - 1)), rehashed
        ).otherwise(kmer)

    def encode_slot(kmer: Column, index: Column) -> Column:
        """Return the hex-encoded slot if this k-mer is the first in its slot, otherwise null."""
        rank_bits = 64 - slot_bits
        candidates = [F.get(items, index + offset) for offset in range(tuple_size)]
        min_kmers = [
            F.when(
                _high_bits_match(kmer, other, rank_bits),
                _rotate_position_to_high_bits(other),
            )
            for other in candidates
        ]
        ordered_hashes = F.transform(
            F.sort_array(F.array(*min_kmers)), lambda x: F.shiftleft(x, _POSITION_BITS)
        )
        slot_prefix = F.shiftleft(F.shiftrightunsigned(kmer, rank_bits), _TUPLE_BITS)
        encoded = F.hex(
            slot_prefix
            + F.shiftrightunsigned(F.xxhash64(ordered_hashes), 64 - _TUPLE_BITS)
        )
        return F.when(
            _high_bits_match(kmer, F.get(items, index - 1), rank_bits), None
        ).otherwise(encoded)

    def with_sorted_items(df: DataFrame, values: Column) -> DataFrame:
        # A single-row explode evaluates the expression only once and lets the following sort use codegen.
        return df.withColumn(items_col, F.explode(F.array(values))).withColumn(
            items_col, F.sort_array(items)
        )

    tokens = docs.withColumn(
        items_col, F.regexp_extract_all(null_to_empty(text), F.lit(TOKEN_PATTERN), 0)
    )
    num_kmers = F.greatest(F.size(items) - k + 1, F.least(F.size(items), F.lit(1)))
    kmers = with_sorted_items(
        tokens, F.transform(F.array_repeat(F.lit(0), num_kmers), hash_kmer)
    )
    ranked = with_sorted_items(kmers, F.transform(items, tag_occurrence))
    return ranked.withColumn(
        output, F.array_join(F.transform(items, encode_slot), " ")
    ).drop(items_col)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots among those that are non-empty in either fingerprint.

    The result is 1 for identical texts, including two empty ones, and approaches 0 as edit distance grows.
    It is null if either fingerprint is null.
    """
    left = F.split(left, " ")
    right = F.split(right, " ")
    slot_ids = F.transform(
        F.concat(left, right),
        lambda slot: F.left(slot, F.length(slot) - _TUPLE_BITS // 4),
    )
    return F.array_size(F.array_intersect(left, right)) / F.array_size(
        F.array_distinct(slot_ids)
    )


def _pack_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position.cast("bigint"))


def _rotate_position_to_high_bits(kmer: Column) -> Column:
    return F.shiftleft(kmer, 64 - _POSITION_BITS).bitwiseOR(
        F.shiftrightunsigned(kmer, _POSITION_BITS)
    )


def _high_bits_match(
    left: Column, right: Column, low_bits: int = _POSITION_BITS
) -> Column:
    """Return whether two values are equal ignoring the lowest ``low_bits`` bits, or null if either is null."""
    return F.shiftright(left.bitwiseXOR(right), low_bits) == 0
