"""Flattening of arbitrarily nested JSON.

Each document is stored in one row and traversed within that row using array functions. This takes
one table scan and no shuffle, regardless of nesting depth.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions import variants
from civiclake.functions.text import count_character


def nesting_depth(json_text: Column | str, opening: str, closing: str) -> Column:
    """Return the maximum nesting depth of one bracket type in valid JSON.

    If there are fewer than three opening brackets, return their count instead.
    """
    ignored_pattern = rf'"(?:[^"\\]++|\\.)*+"|[^"\{opening}\{closing}]++'
    brackets = F.split(F.regexp_replace(json_text, ignored_pattern, ""), "")

    def update_depth(state: Column, bracket: Column) -> Column:
        depth = state["depth"] + F.when(bracket == opening, 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"), F.greatest(depth, state["deepest"]).alias("deepest")
        )

    max_depth = F.aggregate(
        brackets, F.expr("struct(0 AS depth, 0 AS deepest)"), update_depth
    )["deepest"]
    opening_count = count_character(json_text, opening)
    return F.when(opening_count < 3, opening_count).otherwise(max_depth)


def flatten_forest(
    roots: Column, get_children: Callable[[Column], Column], max_depth: Column
) -> Column:
    """Return all nodes of a forest as one array in breadth-first order.

    ``get_children`` returns an array of a node's children, or null. ``max_depth`` is an upper bound on the
    number of levels below the roots. Use a tight bound, such as ``nesting_depth``, because Spark copies
    all accumulated nodes on every iteration.
    """

    def add_level(levels: Column, _: Column) -> Column:
        last_level = F.element_at(levels, -1)
        next_level = F.flatten(F.array_compact(F.transform(last_level, get_children)))
        return F.when(
            F.size(last_level) > 0, F.concat(levels, F.array(next_level))
        ).otherwise(levels)

    return F.flatten(
        F.aggregate(F.array_repeat(F.lit(0), max_depth), F.array(roots), add_level)
    )


def explode_leaves(df: DataFrame, map_column: str) -> DataFrame:
    """Explode a map of variants into one row per leaf, with its key ``path`` and ``value``.

    Nested objects are flattened. Arrays are treated as leaves, and empty objects produce no rows.
    """

    def get_children(node: Column) -> Column:
        def build_child(entry: Column) -> Column:
            return F.struct(
                F.array_append(node["path"], entry["key"]).alias("path"),
                entry["value"].alias("value"),
            )

        return F.transform(
            F.map_entries(variants.cast_to_schema(node["value"], variants.OBJECT)),
            build_child,
        )

    root = F.expr("array(struct(array(key) AS path, value))")
    nodes = flatten_forest(root, get_children, count_character(F.to_json("value"), "{"))
    leaves = F.filter(nodes, lambda node: ~variants.is_object(node["value"]))
    other_columns = [name for name in df.columns if name != map_column]
    return df.select(*other_columns, F.explode(map_column)).select(
        *other_columns,
        F.inline(F.when(variants.is_object(F.col("value")), leaves).otherwise(root)),
    )
