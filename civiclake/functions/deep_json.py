"""Parse JSON trees that exceed the 1,000-level nesting limit of Spark's parser.

Deeply nested documents are split within their row at some of the child arrays. Each extracted array becomes
a separate *branch* and is replaced by a reference. A document is valid if all of its parts are valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions import variants

MAX_DEPTH_PER_PART = 400

# Matches a bracket or the text between two brackets, ignoring brackets inside strings.
_TOKEN = r'(?s)[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++)++'
_BRANCH_REFERENCE_KEY = "cut_out_branch"


def parse_tree(json_col: str, children_key: str) -> Column:
    """Return a single-row generator of the parsed ``doc`` (null if invalid) and its extracted ``branches``.

    ``children_key`` is the field that holds a node's children. Read that field with ``resolve_branch``.
    """

    def to_tree_struct(parsed_parts: Column) -> Column:
        root = F.when(~F.exists(parsed_parts, F.isnull), parsed_parts[0])
        return F.struct(
            root.alias("doc"),
            F.slice(parsed_parts, 2, F.size(parsed_parts)).alias("branches"),
        )

    bracket_count_sql = (
        f"octet_length({json_col}) - octet_length(replace({json_col}, '['))"
    )
    parts = F.expr(
        f"if({bracket_count_sql} < {MAX_DEPTH_PER_PART // 2}, array({json_col}), {_parts(json_col, children_key)})"
    )
    return F.inline(
        F.transform(
            F.array(F.transform(parts, lambda part: variants.parse(part))),
            to_tree_struct,
        )
    )


def resolve_branch(value: Column, branches: Column) -> Column:
    """Return the branch that ``value`` references, or ``value`` itself if it is not a reference."""
    branch = F.when(
        F.size(branches) > 0,
        F.get(branches, F.try_variant_get(value, f"$.{_BRANCH_REFERENCE_KEY}", "int")),
    )
    return F.coalesce(branch, value)


def _parts(json_col: str, children_key: str) -> str:
    """Build SQL that splits JSON into the root followed by its branches, or yields null if a branch is unclosed."""
    # Each cut is a token offset, negated at the end of a branch. ``roots`` is a stack of the open branches' depths.
    split_points_sql = rf"""
        aggregate(
            sequence(0, size(tokens) - 1),
            struct(0 AS depth, array(0) AS roots, array()::array<int> AS cuts),
            (it, i) -> CASE
                WHEN tokens[i] = '[' AND it.depth >= it.roots[0] + {MAX_DEPTH_PER_PART}
                     AND get(tokens, i - 1) RLIKE r'"{children_key}"\s*:\s*\z'
                    THEN struct(it.depth + 1 AS depth, array(it.depth) || it.roots AS roots,
                                it.cuts || array(i) AS cuts)
                WHEN tokens[i] = ']' AND it.depth = it.roots[0] + 1 AND size(it.roots) > 1
                    THEN struct(it.depth - 1 AS depth, slice(it.roots, 2, size(it.roots)) AS roots,
                                it.cuts || array(-i - 1) AS cuts)
                ELSE struct(it.depth + int(tokens[i] IN ('[', '{{')) - int(tokens[i] IN (']', '}}')) AS depth,
                            it.roots AS roots, it.cuts AS cuts)
            END,
            it -> array(0) || it.cuts
        )
    """
    fragments_sql = """
        transform(cuts, (cut, i) -> struct(
            cut >= 0 AS opens,
            array_join(slice(tokens, abs(cut) + 1, coalesce(abs(get(cuts, i + 1)), size(tokens)) - abs(cut)), '')
                AS text
        ))
    """
    assembled_parts_sql = f"""
        aggregate(
            transform(array({split_points_sql}), cuts -> {fragments_sql})[0],
            struct(array()::array<string> AS open, array()::array<string> AS done),
            (it, piece) -> if(
                piece.opens,
                struct(array(piece.text) || it.open AS open, it.done AS done),
                struct(array(it.open[1] || '{{"{_BRANCH_REFERENCE_KEY}":' || size(it.done) || '}}' || piece.text)
                           || slice(it.open, 3, size(it.open)) AS open,
                       it.done || array(it.open[0]) AS done)
            ),
            it -> if(size(it.open) = 1, it.open || it.done, null)
        )
    """
    split_sql = f"transform(array(regexp_extract_all({json_col}, r'{_TOKEN}', 0)), tokens -> {assembled_parts_sql})[0]"
    # A simple scan of the text detects wide, shallow trees, which do not need splitting.
    return f"if(json_array_length({json_col}) IS NULL, {split_sql}, array({json_col}))"
