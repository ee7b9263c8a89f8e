"""Document quality scoring using a few interpretable rules over whole-text statistics.

The rules are learnt from a bounded sample of labelled documents. Scoring requires no shuffle: the statistics are
computed per batch, and the rules run as native column expressions.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import flatten, lengths_to_offsets, find_run_starts, slices
from civiclake.llm.corpus import make_temp_column_names, to_utf8_bytes
from civiclake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from civiclake.llm.words import Words

MAX_TRAINING_ROWS = 20_000

_SENTENCE_PUNCTUATION = ".,;:"
_BYTE_SHARES = {
    "letter_share": [*string.ascii_letters.encode(), *range(128, 256)],
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "sentence_sign_share": _SENTENCE_PUNCTUATION.encode(),
    "symbol_share": [
        ord(char) for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ],
    "line_break_share": b"\n",
}
_WORD_STATISTICS = (
    "words",
    "mean_word_length",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
)
STATISTICS = (*_BYTE_SHARES, *_WORD_STATISTICS)

_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts ``labels.quality`` (0 or 1) from document ``text``, joined on ``doc_id``.

    At most ``max_training_rows`` documents are used, sampled by a hash of their id. Null labels and ids are
    ignored. Duplicate ids count once, using the majority label or 1 on a tie. With no labels, every text
    scores 0.5; with only one class, every text is assigned that class.
    """
    majority_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("label"))
    )
    matched_labels = majority_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sample = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .withColumn("statistics", compute_text_statistics("text"))
    )
    deduplicated = examples.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    table = (
        deduplicated.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_rule_ensemble(
        {name: table[name].to_numpy() for name in STATISTICS},
        table["label"].to_numpy().astype(int),
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``objection`` (the main rejection reason, if any).

    Scores depend only on the full ``text``, with null treated as empty, so identical texts get identical scores.
    Existing columns with the output names are overwritten; other columns and duplicate rows are preserved.
    """
    (stats_col,) = make_temp_column_names(docs, "statistics")
    # Wrapping the UDF in explode stops the optimiser from inlining it into every condition of every rule.
    with_stats = docs.withColumn(
        stats_col, F.explode(F.array(compute_text_statistics("text")))
    )
    scored = with_stats.withColumn("score", model.probability(F.col(stats_col)))
    is_accepted = F.col("score") >= 0.5
    rejection_reason = F.when(~is_accepted, model.strongest_objection(F.col(stats_col)))
    return scored.withColumns(
        {"predicted": is_accepted.cast("int"), "objection": rejection_reason}
    ).drop(stats_col)


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct of a text's ``STATISTICS``. All are language-independent and are 0 for an empty text."""

    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(texts):
                yield pa.StructArray.from_arrays(
                    [
                        *_compute_byte_shares(texts[row_slice]),
                        *_compute_word_statistics(texts[row_slice]),
                    ],
                    STATISTICS,
                )

    return F.arrow_udf(
        compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(to_utf8_bytes(text))


def _compute_byte_shares(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten(texts)
    counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets.tolist())
        ]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return [
        counts[:, list(byte_values)].sum(axis=1) / sizes
        for byte_values in _BYTE_SHARES.values()
    ]


def _compute_word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    counts = np.diff(words.offsets)
    repeats = []
    for unigrams, ngrams in zip(
        words.shingles(1), words.shingles(_PHRASE_WORDS), strict=True
    ):
        run_starts = find_run_starts(unigrams)
        top_word_count = (np.append(run_starts[1:], len(unigrams)) - run_starts).max(
            initial=0
        )
        repeats.append(
            (
                top_word_count,
                len(unigrams) - len(run_starts),
                np.count_nonzero(ngrams[1:] == ngrams[:-1]),
            )
        )
    length_stats = [
        np.diff(lengths_to_offsets(values)[words.offsets])
        for values in (words.lengths, words.lengths <= _SHORT_WORD_BYTES)
    ]
    return [
        counts.astype(float),
        *[
            total / np.maximum(counts, 1)
            for total in (*length_stats, *np.array(repeats).T)
        ],
    ]
