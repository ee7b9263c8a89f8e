"""Tests for the reusable operators, checked against plain Python equivalents."""

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civiclake.errors import DataQualityError, TooManyRowsError
from civiclake.functions import variants
from civiclake.operators import chains
from civiclake.operators.bounded import (
    broadcast_if_small,
    collect_metadata,
    create_literal_df,
)
from civiclake.operators.columns import conform_to_schema, union_all
from civiclake.operators.keyed import get_latest_records, pair_latest_records, upsert
from civiclake.operators.numbering import with_exclusive_prefix_sum
from civiclake.operators.percentiles import mark_percentile
from civiclake.operators.quality import (
    find_dangling_references,
    find_duplicate_keys,
    require_no_violations,
)
from civiclake.operators.skew import (
    find_hot_keys,
    salted_join,
    split_by_hot_keys,
    spread,
)
from civiclake.operators.trees import explode_leaves
from tests.support import assert_same_rows, collect_sorted_rows

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)
tables = st.dictionaries(
    st.sampled_from([None, "", "a", "A", "é"]), st.none() | st.integers(0, 9)
)


@few_examples
@given(stored=tables, incoming=tables)
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, incoming):
    target_df, updates_df = (
        create_literal_df(spark, list(rows.items()), "key string, value int")
        for rows in (stored, incoming)
    )
    upserted_df = upsert(target_df, updates_df, ["key"])
    assert_same_rows(collect_sorted_rows(upserted_df), (stored | incoming).items())
    assert collect_sorted_rows(
        upsert(upserted_df, updates_df, ["key"])
    ) == collect_sorted_rows(upserted_df)


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    df = create_literal_df(
        spark,
        [("a", 1, "x"), ("a", 3, None), (None, 2, "y"), (None, 0, "z")],
        "k string, seq int, v string",
    )
    assert collect_sorted_rows(get_latest_records(df, ["k"])) == [
        (None, 2, "y"),
        ("a", 3, None),
    ]


def test_pair_latest_records_is_null_safe_full_outer_join(spark):
    stored_df = create_literal_df(
        spark, [(None, 1), (None, 2), ("only stored", 3)], "k string, seq int"
    )
    incoming_df = create_literal_df(
        spark, [(None, 5), ("only incoming", 4)], "k string, seq int"
    )
    assert collect_sorted_rows(
        pair_latest_records(stored_df, incoming_df, ["k"]),
        "k",
        "stored.seq",
        "incoming.seq",
    ) == [
        (None, 2, 5),
        ("only incoming", None, 4),
        ("only stored", 3, None),
    ]


def test_union_and_conform_match_columns_by_name(spark):
    drifted_df = create_literal_df(
        spark, [("7", 1, "dropped")], "Count string, id int, extra string"
    )
    conformed_df = conform_to_schema(
        drifted_df, "id bigint, count bigint, host string, note string", {"host": ""}
    )
    assert collect_sorted_rows(conformed_df) == [(1, 7, "", None)]
    assert collect_sorted_rows(
        union_all([spark.range(1), conformed_df, spark.range(2, 3)]), "id", "count"
    ) == [
        (0, None),
        (1, 7),
        (2, None),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 600 THEN 0 WHEN id < 880 THEN id % 7 END AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    joined_df = salted_join(
        df,
        lookup_df,
        ["key"],
        ["id"],
        how,
        find_hot_keys(df, ["key"], rows_per_shard=20),
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_split_isolates_only_hot_keys_including_null(spark):
    df = spark.range(100_000).selectExpr("id", "if(id < 60000, NULL, id) AS key")
    assert [split_df.count() for split_df in split_by_hot_keys(df, ["key"])] == [
        40_000,
        60_000,
    ]
    assert split_by_hot_keys(df, ["id"]) == (df, None)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(8000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    hot_keys = find_hot_keys(df, ["key"], rows_per_shard=100)
    joined_df = salted_join(
        df, session.range(8000).toDF("key"), ["key"], ["id"], hot_keys=hot_keys
    )
    assert len(hot_keys) == 1
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    well_partitioned_df = spark.range(1000, numPartitions=parallelism + 1)
    assert spread(well_partitioned_df, "id") is well_partitioned_df
    repartitioned_df = spread(spark.range(1000 * parallelism, numPartitions=1), "id")
    assert (
        repartitioned_df.select(F.spark_partition_id()).distinct().count()
        == parallelism
    )


def test_explode_leaves_flattens_objects_but_not_arrays(spark):
    document = {
        "a": 1,
        "b": {"c": {"d": None}, "empty": {}, "list": [{"x": 1}]},
        "b.list": "same name",
    }
    df = create_literal_df(spark, [(json.dumps(document),)], "x string")
    leaves_df = explode_leaves(
        df.select(variants.parse("x", variants.OBJECT).alias("members")), "members"
    )
    assert sorted(leaves_df.select("path", F.to_json("value")).collect()) == [
        (["a"], "1"),
        (["b", "c", "d"], "null"),
        (["b", "list"], '[{"x":1}]'),
        (["b.list"], '"same name"'),
    ]


@pytest.mark.parametrize("percent", [50, 95])
def test_percentile_uses_nearest_rank(spark, percent):
    rng = random.Random(percent)
    groups = {size: [rng.randrange(30) for _ in range(size)] for size in range(62)}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    histogram_df = (
        create_literal_df(spark, rows, "g int, v int").groupBy("g", "v").count()
    )
    grouped = mark_percentile(histogram_df, ["g"], "v", "count", percent).groupBy("g")
    assert collect_sorted_rows(
        grouped.agg(F.expr("min(v) FILTER (WHERE reaches_percentile)"))
    ) == [
        (size, sorted(values)[math.ceil(size * percent / 100) - 1] if values else None)
        for size, values in groups.items()
    ]


def compute_distances(spark, links: list[tuple[int, int]]) -> dict[int, int]:
    """Return distances to the nearest broken link by node, treating negative targets as missing."""
    links_df = create_literal_df(
        spark,
        [(node, target, target < 0) for node, target in links],
        "node int, target int, broken boolean",
    )
    return dict(chains.distance_to_broken_link(links_df).collect())


@pytest.mark.parametrize("seed", range(3))
def test_distances_match_breadth_first_search(spark, seed):
    rng = random.Random(seed)
    links = [
        (node, -1 if rng.random() < 0.01 else (node + rng.randint(-9, 3)) % 400)
        for node in range(400)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 3]))
    ]
    expected: dict[int, int] = {}
    frontier, distance = {-1}, 0
    while frontier:
        distance += 1
        frontier = {
            node
            for node, target in links
            if target in frontier and node not in expected
        }
        expected |= dict.fromkeys(frontier, distance)
    assert compute_distances(spark, links) == expected


def test_distances_converge_in_few_iterations_on_long_chain_and_cycles(
    spark, monkeypatch
):
    staged_columns = []
    original_stage = chains.stage
    monkeypatch.setattr(
        chains,
        "stage",
        lambda df, folder: staged_columns.append(df.columns)
        or original_stage(df, folder),
    )
    chain = [(node, node - 1) for node in range(1000)]
    cycles = [(2000, 2000), (2001, 2002), (2002, 2003), (2003, 2001)]
    assert compute_distances(spark, chain + cycles) == {
        node: node + 1 for node in range(1000)
    }
    assert 0 < sum("onward_moves" in columns for columns in staged_columns) <= 11


def test_distances_cover_long_chain_with_two_links_per_node(spark):
    links = [(node, node - step) for node in range(64) for step in (1, 2)]
    assert compute_distances(spark, links) == {
        node: node // 2 + 1 for node in range(64)
    }


def test_key_checks_find_violations_and_quality_gate_raises(spark):
    references_df = create_literal_df(
        spark, [(1,), (1,), (2,), (2,), (2,), (3,)], "id int"
    )
    assert collect_sorted_rows(find_duplicate_keys(references_df, ["id"])) == [
        (1, 2),
        (2, 3),
    ]
    dangling_df = find_dangling_references(
        references_df, references_df.filter("id = 1"), ["id"]
    )
    assert collect_sorted_rows(dangling_df) == [(2, 3), (3, 1)]
    require_no_violations(dangling_df.filter("id > 3"), "no orphans")
    with pytest.raises(DataQualityError, match="no orphans"):
        require_no_violations(dangling_df, "no orphans")


def test_collect_metadata_raises_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "things", max_rows=3)) == 3
    with pytest.raises(TooManyRowsError, match="more than 3 things"):
        collect_metadata(spark.range(4), "things", max_rows=3)


def test_broadcasts_only_within_row_limit(spark):
    df = spark.range(4)
    assert broadcast_if_small(df, max_rows=3) is df
    assert broadcast_if_small(df, max_rows=4) is not df
    assert collect_sorted_rows(
        broadcast_if_small(df, max_rows=4)
    ) == collect_sorted_rows(df)


def test_prefix_sum_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = with_exclusive_prefix_sum(
        session.range(500), "before", F.col("id"), [F.desc("id")]
    )
    assert collect_sorted_rows(totals_df) == [
        (number, sum(range(number + 1, 500))) for number in range(500)
    ]
