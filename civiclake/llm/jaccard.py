"""Near-duplicate detection using an exact, size-aware Jaccard similarity join on word shingles.

The join uses prefix filtering: with shingles ordered rarest first, two sets that meet the threshold share
``overlap`` shingles within short prefixes. Candidate pairs are generated in one of two ways:

- A *small* prefix enumerates all its subsets of size ``overlap``, and small prefixes are joined on those subsets.
  The cost grows with the prefix size, but not with shingle frequency.
- A *large* prefix scans the posting list of each of its shingles and counts the matches with each other set.
  The cost is the total length of those lists.

The size boundary between the two minimises the total cost. Candidates are verified against the full sets.

Thousands of near duplicates would produce a quadratic number of pairs. To avoid this, members of a long posting
list are first compared with its most central member. The join then skips pairs that are already connected,
which cannot change the connected components.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.buckets import BUCKET_BYTES
from civiclake.llm.components import connected_components, relabel
from civiclake.llm.corpus import make_temp_column_names
from civiclake.llm.shingle_sets import build_shingle_sets, text_digest
from civiclake.scratch import checkpoint, scratch_folder, stage

# Largest prefix eligible for subset enumeration. This bounds the histogram used to choose the size boundary.
_MAX_SMALL_PREFIX_SIZE = 256
# Longer posting lists are split into shards of this size, and each scan probes every shard.
_ENTRIES_PER_SHARD = 128


@dataclass(frozen=True)
class JoinSettings:
    """Performance settings for the similarity join. They do not affect the result."""

    overlap: int = 2
    crowd: int = 16
    # Maximum size of a small prefix, or None to choose it by estimated cost.
    boundary: int | None = None
    bucket_bytes: int = BUCKET_BYTES


def mark_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Each ``text`` is represented as a set of ``width``-word shingles, with A to Z lower-cased. A text with fewer
    words has a single shingle. Texts are never truncated, and two match if their Jaccard similarity is at least
    ``threshold``. Shingles are compared by 64-bit hash.

    Null, empty and blank texts never match, even with each other. Duplicate rows are kept and match each other.
    Rows with a null id are matched normally, and a component with only null ids gets a null ``component_id``.
    Existing columns with the output names are overwritten.
    """
    ratio = _to_fraction(threshold)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sets = stage(
            build_shingle_sets(
                docs, width, ratio, settings.overlap, settings.bucket_bytes
            ),
            scratch_dir,
        )
        components = _SizeAwareJoin(sets, ratio, settings, scratch_dir).components()
        first_ids = docs.groupBy(text_digest().alias("digest")).agg(
            F.min("doc_id").alias("first_id")
        )
        texts = sets.select("digest", "size", F.col("node").alias("component")).join(
            first_ids, "digest"
        )
        texts = stage(relabel(texts, "component", components), scratch_dir)
        component_ids = stage(
            texts.groupBy("component").agg(F.min("first_id").alias("component_id")),
            scratch_dir,
        )
        (lookup_col,) = make_temp_column_names(docs, "found")
        lookup_df = checkpoint(
            texts.join(component_ids, "component").select(
                F.struct("digest", "size", "component_id").alias(lookup_col)
            )
        )

    size = F.col(lookup_col)["size"]
    component_id = F.when(size > 0, F.col(lookup_col)["component_id"]).otherwise(
        F.col("doc_id")
    )
    joined = docs.join(lookup_df, text_digest() == F.col(lookup_col)["digest"])
    return joined.withColumns({"n_shingles": size, "component_id": component_id}).drop(
        lookup_col
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` for every matching pair of distinct texts.

    Each text is identified by the largest ``doc_id`` among its exact duplicates, which is their ``keep_id`` in
    ``mark_exact_duplicates``. Matching rules and edge cases follow ``mark_near_duplicates``. Use that function to
    deduplicate: this one returns the raw join output, which is quadratic in the size of a near-duplicate group.
    """
    ratio = _to_fraction(threshold)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sets = stage(
            build_shingle_sets(
                docs, width, ratio, settings.overlap, settings.bucket_bytes
            ),
            scratch_dir,
        )
        pairs = _SizeAwareJoin(sets, ratio, settings, scratch_dir).links()
        ids = sets.join(
            docs.groupBy(text_digest().alias("digest")).agg(
                F.max("doc_id").alias("id")
            ),
            "digest",
        )
        for side in ("left", "right"):
            pairs = pairs.join(ids.select("node", "id").toDF(side, f"{side}_id"), side)
        return checkpoint(pairs.select("left_id", "right_id", "similarity"))


def choose_size_boundary(
    histogram: Sequence[tuple[int, int, int]], overlap: int
) -> int:
    """Return the prefix size cutoff that minimises the total cost of subset enumeration and posting list scans.

    Each ``histogram`` row holds a prefix size, the number of such prefixes and the number of entries they would scan.
    """
    best_size, min_cost_delta, cost_delta = 0, 0, 0
    for size, num_prefixes, scan_cost in sorted(histogram):
        cost_delta += num_prefixes * math.comb(size, overlap) - scan_cost
        if cost_delta < min_cost_delta:
            best_size, min_cost_delta = size, cost_delta
    return best_size


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


class _SizeAwareJoin:
    """A size-aware similarity self-join. An *entry* is one prefix shingle of a set, in that shingle's posting list.

    An entry's ``room`` is an upper bound on the set's overlap with another set, given that this is their
    ``overlap``-th common shingle. An entry is ``settled`` if its set is known to be connected to the list's leader
    (its most central set). Intermediate results are staged in ``scratch_dir``, which truncates the lineage and
    lets Spark split skewed keys in later joins.
    """

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        settings: JoinSettings,
        scratch_dir: str,
    ):
        self._sets = sets.filter("n_shared > 0")
        self._threshold = threshold
        self._settings = settings
        self._folder = scratch_dir

    def links(self) -> DataFrame:
        prefixes = self._prefixes(
            self._entries().withColumn("component", F.col("node"))
        )
        return self._verified(self._candidates(stage(prefixes, self._folder)))

    def components(self) -> DataFrame:
        entries = stage(self._entries(), self._folder)
        hot_entries = entries.filter(
            (F.col("length") > self._settings.crowd)
            & (F.col("node") != F.col("leader"))
        )
        leader_pairs = hot_entries.select(
            F.col("node").alias("left"), F.col("leader").alias("right")
        ).distinct()
        initial_components = connected_components(
            self._verified(leader_pairs), self._folder
        )

        labelled = relabel(
            relabel(
                entries.withColumn("component", F.col("node")),
                "component",
                initial_components,
            ),
            "leader",
            initial_components,
        )
        prefixes = stage(self._prefixes(labelled), self._folder)
        edges = self._verified(self._candidates(prefixes))
        return connected_components(
            edges.drop("similarity").union(
                initial_components.select("node", "component")
            ),
            self._folder,
        )

    def _entries(self) -> DataFrame:
        """Return entries that could match another in their posting list, with the list's ``length`` and ``leader``."""
        entries = self._sets.select(
            "node", "size", "n_shared", F.posexplode("prefix").alias("place", "key")
        ).select(
            "node",
            "size",
            "key",
            (F.col("n_shared") - F.col("place") + self._settings.overlap - 1).alias(
                "room"
            ),
        )
        # The set with the fewest rarer shingles is the most representative of the posting list.
        centrality = F.col("room") / F.col("size") + F.hash("node") * 1e-15
        list_stats = entries.groupBy("key").agg(
            F.count("*").alias("length"),
            F.min("size").alias("smallest"),
            F.max_by("node", centrality).alias("leader"),
        )
        joined = entries.join(
            stage(list_stats.filter("length > 1"), self._folder), "key"
        )
        return joined.filter(
            self._suffices(F.col("room"), F.col("size"), F.col("smallest"))
        ).drop("smallest")

    def _prefixes(self, entries: DataFrame) -> DataFrame:
        """Collect each set's ``entries``, rarest first, and count the posting list entries it would scan."""
        is_settled = F.col("component") == F.col("leader")
        num_shards = F.ceil(F.col("length") / _ENTRIES_PER_SHARD)
        entry = F.struct(
            "room", "key", is_settled.alias("settled"), num_shards.alias("shards")
        )
        return entries.groupBy("node", "size", "component").agg(
            F.sort_array(F.collect_list(entry), asc=False).alias("entries"),
            F.sum(F.when(is_settled, 0).otherwise(F.col("length"))).alias("scanned"),
        )

    def _candidates(self, prefixes: DataFrame) -> DataFrame:
        overlap = self._settings.overlap
        ratio = self._threshold
        # The subset join would miss sets that can match on fewer than ``overlap`` shingles.
        has_subsets = (
            F.col("size") * ratio.numerator > (overlap - 1) * ratio.denominator
        )
        is_small = has_subsets & (
            F.size("entries") <= self._boundary(prefixes.filter(has_subsets))
        )
        sets = prefixes.withColumn("small", is_small).drop("scanned")

        subsets = self._subsets(sets.filter("small"))
        subset_pairs = self._meetings(subsets.filter("NOT settled"), subsets).select(
            "left", "right"
        )

        entries = sets.select("*", F.inline("entries")).drop("entries")
        large_entries = entries.filter("NOT small")
        scan_pairs = self._meetings(large_entries.filter("NOT settled"), entries).union(
            self._meetings(
                entries.filter("small AND NOT settled"), large_entries.filter("settled")
            )
        )
        pair_counts = scan_pairs.groupBy("left", "right", "sizes").count()
        has_min_overlap = (F.col("count") >= overlap) | self._suffices(
            F.col("count"), F.col("sizes"), F.lit(0)
        )
        return subset_pairs.distinct().union(
            pair_counts.filter(has_min_overlap).select("left", "right")
        )

    def _boundary(self, prefixes: DataFrame) -> int:
        if self._settings.boundary is not None:
            return self._settings.boundary
        histogram = prefixes.groupBy(F.size("entries").alias("entries")).agg(
            F.count("*"), F.sum("scanned")
        )
        return choose_size_boundary(
            histogram.filter(F.col("entries") <= _MAX_SMALL_PREFIX_SIZE).collect(),
            self._settings.overlap,
        )

    def _subsets(self, sets: DataFrame) -> DataFrame:
        """Return one entry per subset, taking ``settled`` from its first shingle and ``room`` from its last."""
        remaining = F.slice("entries", F.col("place") + 2, F.size("entries"))
        subsets = sets.select("*", F.posexplode("entries").alias("place", "first"))
        subsets = subsets.select(
            "node", "size", "component", "small", "first.*", remaining.alias("entries")
        )
        for _ in range(self._settings.overlap - 1):
            exploded = subsets.select(
                "*", F.posexplode("entries").alias("place", "next")
            )
            updates = {
                "key": F.xxhash64("key", "next.key"),
                "room": F.col("next.room"),
                "entries": remaining,
            }
            subsets = exploded.withColumns(updates).drop("place", "next")
        return subsets.drop("entries")

    def _meetings(
        self, probe_entries: DataFrame, index_entries: DataFrame
    ) -> DataFrame:
        """Join unsettled probe entries to index entries from other components, giving one row per pair and key.

        A row is kept only if the overlap bounds of both entries can meet the threshold.
        """
        probe, other = F.col("mine"), F.col("other")
        probe_df = probe_entries.select(
            "key",
            F.expr("explode(sequence(0, shards - 1)) AS shard"),
            F.struct("*").alias("mine"),
        )
        index_df = index_entries.select(
            "key",
            F.pmod(F.hash("node"), F.col("shards")).alias("shard"),
            F.struct("*").alias("other"),
        )
        # Avoid emitting a pair twice when both entries are on the probe side.
        is_canonical = (
            other["settled"]
            | (other["small"] != probe["small"])
            | (probe["node"] < other["node"])
        )
        can_match = self._suffices(
            F.least(probe["room"], other["room"]), probe["size"], other["size"]
        )
        matches = probe_df.join(index_df, ["key", "shard"]).filter(
            (probe["component"] != other["component"]) & is_canonical & can_match
        )
        return matches.select(
            F.least(probe["node"], other["node"]).alias("left"),
            F.greatest(probe["node"], other["node"]).alias("right"),
            (probe["size"] + other["size"]).alias("sizes"),
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            sets = self._sets.select("node", "size", "shared").toDF(
                side, f"{side}_size", f"{side}_set"
            )
            pairs = pairs.join(sets, side)
        num_common = F.size(F.array_intersect("left_set", "right_set")).cast("bigint")
        left_size = F.col("left_size")
        right_size = F.col("right_size")
        similarity = (num_common / (left_size + right_size - num_common)).alias(
            "similarity"
        )
        return pairs.filter(self._suffices(num_common, left_size, right_size)).select(
            "left", "right", similarity
        )

    def _suffices(self, num_common: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes meet the Jaccard threshold with ``num_common`` shared shingles."""
        return (
            num_common * self._threshold.denominator
            >= (size + other_size - num_common) * self._threshold.numerator
        )
