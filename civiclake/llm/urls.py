"""URL filtering with a path-template tree per host, using only built-in Spark functions.

1. Replace numbers and ids in path segments with placeholders, and segments that are rare on their host with
   wildcards. This reduces each host's paths to a small tree.
2. Merge sibling branches whose labels do not differ significantly from their parent's, as well as those that
   differ from it by a similar amount.
3. Treat each path through the merged tree as a template. Its purity is the fraction of its labelled pages that
   are bad, smoothed towards the host's rate. Templates that reach the purity threshold are rejected.

URL counts are pre-aggregated by normalized path before any shuffle, and the tree is never collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import null_to_empty
from civiclake.llm.corpus import make_temp_column_names
from civiclake.scratch import checkpoint

WILDCARD = "*"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches hashes and UUIDs.
_ID_PATTERN = r"(?<![0-9A-Za-z])[0-9A-Fa-f-]{16,}+"


class Rule(NamedTuple):
    """An allow or block rule for paths that start with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    # Maximum tree depth. Deeper segments are combined into the last level.
    levels: int = 8
    # A segment becomes a wildcard if fewer URLs than this contain it on the same host and level.
    min_support: int = 5
    # A branch is an outlier if its bad rate is more than this many standard errors from its siblings'.
    critical_z: float = 2.58
    # Prior bad rate for a host without labels, and the pseudo-count that weights the parent's rate.
    prior: float = 0.1
    smoothing: float = 4.0
    reject_from: float = 0.6


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``template`` and ``purity`` for each ``url``.

    ``is_bad`` is the page label, or null if unlabelled. The longest matching rule sets the verdict, with ties
    going to the first listed. If no rule matches, the template sets it. URLs that are null or lack ``://`` get an
    empty host and path and are classified as one group. Duplicate rows are all counted. Existing columns with
    any of the six output names are overwritten.
    """
    (temp_column,) = make_temp_column_names(pages, "found")
    templates = checkpoint(
        fit_templates(pages, is_bad, settings).select(F.struct("*").alias(temp_column))
    )
    host, path = parse_host_and_path("url")
    template = F.col(temp_column)
    rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    join_condition = (F.col("host") == template["host"]) & (
        _normalize_path(F.col("path")) == template["shape"]
    )
    output_columns = {
        "rule": rule["name"],
        "verdict": F.coalesce(
            rule["verdict"], F.when(template["rejected"], "block"), F.lit("allow")
        ),
        "template": template["template"],
        "purity": template["purity"],
    }
    parsed_df = pages.withColumns({"host": host, "path": path})
    return (
        parsed_df.join(templates, join_condition, "left")
        .withColumns(output_columns)
        .drop(temp_column)
    )


def fit_templates(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the ``template``, its ``purity`` and a ``rejected`` flag for each ``host`` and path ``shape``."""
    host, path = parse_host_and_path("url")
    leaves = checkpoint(
        pages.groupBy(host.alias("host"), _normalize_path(path).alias("shape")).agg(
            F.count("*").alias("urls"),
            F.count(is_bad).alias("labelled"),
            F.count_if(is_bad).alias("bad"),
        )
    )
    paths = _merge_similar_branches(
        _generalise_rare_segments(leaves, settings), settings
    )
    leaves = checkpoint(
        paths.withColumn("template", F.array_join("segments", "/")).drop("segments")
    )

    def smooth_bad_rate(parent_rate: Column) -> Column:
        return (F.col("bad") + settings.smoothing * parent_rate) / (
            F.col("labelled") + settings.smoothing
        )

    hosts = _aggregate_counts(leaves, "host").select(
        "host", smooth_bad_rate(F.lit(settings.prior)).alias("host_purity")
    )
    templates = _aggregate_counts(leaves, "host", "template").join(hosts, "host")
    purities = templates.select(
        "host", "template", smooth_bad_rate(F.col("host_purity")).alias("purity")
    )
    return leaves.join(purities, ["host", "template"]).select(
        "host",
        "shape",
        "template",
        "purity",
        (F.col("purity") >= settings.reject_from).alias("rejected"),
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, excluding any query or fragment."""
    host, path = (
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, _UPPER, _UPPER.lower()), path


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _generalise_rare_segments(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    # Paths start with a slash, so level 0 is an empty segment that represents the root.
    segments = leaves.select(
        "*",
        F.posexplode(F.split("shape", "/", settings.levels + 1)).alias(
            "level", "segment"
        ),
    )
    support = _aggregate_counts(segments, "host", "level", "segment")
    frequent_segments = support.filter(
        (F.col("urls") >= settings.min_support) | (F.col("level") == 0)
    )
    names = frequent_segments.select(
        "host", "level", "segment", F.col("segment").alias("name")
    )
    return checkpoint(
        _rebuild_paths(segments.join(names, ["host", "level", "segment"], "left"))
    )


def _merge_similar_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Merge non-outlier siblings into the branch ``*``, and outliers by rounded bad rate, e.g. into ``*~0.9``.

    A branch with no sibling to merge with keeps its name.
    """
    segments = paths.select("*", F.posexplode("segments").alias("level", "segment"))
    segments = segments.withColumn("parent", F.slice("segments", 1, F.col("level")))
    branches = _aggregate_counts(segments, "host", "parent", "segment")
    parents = _aggregate_counts(branches, "host", "parent").select(
        "host",
        "parent",
        F.col("labelled").alias("pooled"),
        F.try_divide("bad", "labelled").alias("share"),
    )
    # Two-proportion z-test of a branch against all its siblings, rearranged to avoid dividing by the variance.
    labelled = F.col("labelled")
    pooled_rate = F.col("share")
    variance = (
        labelled
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - F.try_divide(labelled, F.col("pooled")))
    )
    is_outlier = (variance > 0) & (
        F.pow(F.col("bad") - labelled * pooled_rate, 2)
        > settings.critical_z**2 * variance
    )
    rate_bucket = F.when(
        is_outlier, F.round(F.try_divide("bad", "labelled"), 1).cast("string")
    )
    merge_keys = ["host", "parent", "merged"]
    bucketed_df = branches.join(parents, ["host", "parent"]).withColumn(
        "merged", F.concat_ws("~", F.lit(WILDCARD), rate_bucket)
    )
    group_sizes = checkpoint(bucketed_df.groupBy(*merge_keys).count())
    name = F.when(F.col("count") > 1, F.col("merged")).otherwise(F.col("segment"))
    names = bucketed_df.join(group_sizes, merge_keys).select(
        "host", "parent", "segment", name.alias("name")
    )
    return _rebuild_paths(segments.join(names, ["host", "parent", "segment"], "left"))


def _rebuild_paths(segments: DataFrame) -> DataFrame:
    """Rebuild each leaf's path from the ``name`` of its segments, using a wildcard where ``name`` is null."""
    segment = F.struct("level", F.coalesce("name", F.lit(WILDCARD)).alias("name"))
    leaves = segments.groupBy("host", "shape", "urls", "labelled", "bad")
    return leaves.agg(F.sort_array(F.collect_list(segment))["name"].alias("segments"))


def _aggregate_counts(df: DataFrame, *keys: str) -> DataFrame:
    # Checkpoint because Spark only optimizes a skewed join if neither side was just aggregated by the join keys.
    return checkpoint(
        df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in ("urls", "labelled", "bad")]
        )
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
