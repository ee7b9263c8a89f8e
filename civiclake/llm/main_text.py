"""Main text extraction from web pages using maximum subsequence segmentation.

Words get positive scores and tags negative ones, based on how often each token kind is content on labelled pages.
Labels come from a page's own markup: an ``article`` or ``main`` element, or a class such as ``post-body``. The
learnt scores also apply to pages without these markers. A linear scan finds the highest-scoring contiguous span.

Only the counts per token kind are shuffled, and there is a fixed set of a few hundred kinds.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.corpus import to_utf8_bytes
from civiclake.llm.markup import Token, tokenize_html

# A (token kind, zone) pair. The zone is inside or outside the marked content, or anywhere on an unmarked page.
Feature = tuple[str, str]
INSIDE = "inside"
OUTSIDE = "outside"
ANYWHERE = "anywhere"

# Penalty for a tag that is never content, relative to a score of 1 for a word that is always content.
TAG_COST = 6.0

# Prior content shares, assumed for token kinds that appear on no labelled page.
_TAG_PRIOR = 0.7
_LINK_PRIOR = 0.2
_TEXT_PRIOR = 0.8
_ZONE_PRIORS = {INSIDE: 0.99, OUTSIDE: 0.001}
# Word counts are estimated from text length, which also works for writing systems without spaces.
_CHARACTERS_PER_WORD = 6


def fit_content_shares(
    pages: DataFrame, html_col: str = "html"
) -> dict[Feature, float]:
    """Estimate the smoothed share of each feature's tokens that are content, across all labelled pages."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[Feature] = Counter()
        for batch in batches:
            for tokens in _tokenize_pages(batch.column(0)):
                token_features = zip(tokens, _extract_features(tokens), strict=True)
                counts.update(
                    feature
                    for token, feature in token_features
                    if token.is_tag or token.text.strip()
                )
        rows = [
            {"kind": kind, "zone": zone, "tokens": count}
            for (kind, zone), count in counts.items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    counts = pages.select(to_utf8_bytes(html_col)).mapInArrow(
        count_features, "kind string, zone string, tokens bigint"
    )
    zone_totals = [
        F.sum(F.when(F.col("zone") == zone, F.col("tokens")).otherwise(0))
        for zone in (INSIDE, OUTSIDE)
    ]
    shares = {}
    for kind, inside, outside in counts.groupBy("kind").agg(*zone_totals).collect():
        zone_counts = {
            INSIDE: (inside, inside),
            OUTSIDE: (0, outside),
            ANYWHERE: (inside, inside + outside),
        }
        for zone, (content_count, total_count) in zone_counts.items():
            shares[kind, zone] = (content_count + _get_prior((kind, zone))) / (
                total_count + 1
            )
    return shares


def extract_main_text(html: Column | str, shares: Mapping[Feature, float]) -> Column:
    """Return the text of the highest-scoring span, with character references decoded and whitespace collapsed.

    Menus, adverts, forms and comments within the span are also removed. Pages are never truncated, and a null
    page or one without content yields an empty string. Ties go to the first span. Rows are processed
    independently, so duplicate rows and other columns do not affect the result.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = []
        for tokens in _tokenize_pages(pages):
            start, end = find_max_subarray(
                list(map(score_token, tokens, _extract_features(tokens)))
            )
            texts.append(
                " ".join("".join(token.text for token in tokens[start:end]).split())
            )
        return pa.array(texts, pa.string())

    def score_token(token: Token, feature: Feature) -> float:
        share = shares.get(feature) or _get_prior(feature)
        if token.is_tag:
            return TAG_COST * (share - 1)
        return share * math.ceil(len(token.text.strip()) / _CHARACTERS_PER_WORD)

    return F.arrow_udf(extract_batch, "string")(to_utf8_bytes(html))


def find_max_subarray(
    scores: Sequence[float], threshold: float = 0.5
) -> tuple[int, int]:
    """Return the start and end of the maximum-sum subarray, or an empty span if no sum exceeds ``threshold``."""
    best_sum = threshold
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, index
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_span = (start, index + 1)
    return best_span


def _tokenize_pages(pages: pa.Array) -> Iterator[list[Token]]:
    return (tokenize_html(page.as_py().decode(errors="replace")) for page in pages)


def _extract_features(tokens: Sequence[Token]) -> list[Feature]:
    max_mark = max((token.mark for token in tokens), default=0)
    return [
        (
            token.kind,
            ANYWHERE if not max_mark else INSIDE if token.mark == max_mark else OUTSIDE,
        )
        for token in tokens
    ]


def _get_prior(feature: Feature) -> float:
    kind, zone = feature
    kind_prior = (
        _TAG_PRIOR
        if kind.startswith("<")
        else _LINK_PRIOR if kind.endswith("link") else _TEXT_PRIOR
    )
    return _ZONE_PRIORS.get(zone, kind_prior)
