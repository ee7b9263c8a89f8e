"""Extract and replace table and field references in JSON.

References can appear at any depth, as ``"source-table":12`` or ``["field",34,...]``. In compact JSON these
patterns cannot occur inside a string, where every quote is escaped, so a regex can find them without
traversing the document.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import null_to_empty
from civiclake.operators.keyed import get_latest_records
from civiclake.operators.skew import salted_join
from civiclake.plans.dashboards.crosswalk import deduplicate_tables_by_name

# The prefix before an id. It also identifies the reference type, since table and field ids can overlap.
TABLE = '"source-table":'
FIELD_REF_PREFIX = '["field",'

_REFERENCE_PATTERN = r'(?:(?<=[{,])"source-table":|\["field",)-?\d++(?=[,\]}])'
# A derived card references its base card as the source table.
_BASE_CARD_PATTERN = r'(?<=[{,]"source-table":"card__)\d++(?=")'


def mentions(json_text: Column | str) -> Column:
    """Extract all table and field references from compact JSON, each as a prefix followed by an id."""
    return F.regexp_extract_all(json_text, F.lit(_REFERENCE_PATTERN), 0)


def id_of(mention: Column) -> Column:
    """Parse the trailing id of a reference, returning null if it overflows a bigint."""
    return F.substring_index(F.substring_index(mention, ",", -1), ":", -1).try_cast(
        "bigint"
    )


def extract_referenced_ids(json_text: Column | str, prefix: str) -> Column:
    """Extract the ids with the given prefix from compact JSON, preserving order and duplicates."""
    matching_refs = F.filter(
        mentions(json_text), lambda mention: mention.startswith(prefix)
    )
    return F.array_compact(F.transform(matching_refs, id_of))


def sorted_distinct(values: Column) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(values)))


def extract_base_card_ids(json_text: Column | str) -> Column:
    """Extract base card ids from compact JSON, preserving order and duplicates. Bigint overflow yields null."""
    return F.regexp_extract_all(json_text, F.lit(_BASE_CARD_PATTERN), 0).try_cast(
        "array<bigint>"
    )


def replace_references(json_text: Column, replacements: Column) -> Column:
    """Replace each reference in compact JSON with the element at the same position in ``replacements``."""
    return _interleave(
        F.split(json_text, _REFERENCE_PATTERN), F.coalesce(replacements, F.array())
    )


def replace_base_cards(json_text: Column, map_id: Callable[[Column], Column]) -> Column:
    return _interleave(
        F.split(json_text, _BASE_CARD_PATTERN),
        F.transform(extract_base_card_ids(json_text), map_id).cast("array<string>"),
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    """Interleave segments and replacements in one pass, so new ids are never remapped and 12 never matches in 123."""
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda text, repl: F.concat(text, null_to_empty(repl)),
        ),
        "",
    )


def with_replacements(
    objects: DataFrame, keys: Sequence[str], tables: DataFrame
) -> DataFrame:
    """Add the ``replacements`` that repoint each checkpointed object's ``mentions`` to its ``database_id``.

    Each referenced id is resolved to a table and field name, then matched by name in the target database. If the
    objects have a ``source_database``, only its ids are resolved. Unmatched references are left unchanged and
    listed once each in ``unmapped``. References keep their position through the joins, avoiding a later lookup.
    """
    scope_keys = [column for column in objects.columns if column == "source_database"]
    join_keys = ["part_id", "is_field", *scope_keys]
    references = objects.selectExpr(
        *keys, "database_id", *scope_keys, "posexplode(mentions) AS (place, mention)"
    ).withColumns(
        {
            "is_field": F.col("mention").startswith(FIELD_REF_PREFIX),
            "part_id": id_of(F.col("mention")),
        }
    )
    # If a field id appears in multiple tables, use the newest table (highest id).
    catalog = _parts(tables, "table_id", "fields").withColumnRenamed(
        "database_id", "source_database"
    )
    name_lookup = get_latest_records(catalog, join_keys, "table_id")
    target_ids = (
        _parts(deduplicate_tables_by_name(tables), "new_table_id", "new_fields")
        .groupBy("database_id", "table_name", "is_field", "part_name")
        .agg(F.expr("max(part_id) AS new_id"))
    )
    replacement_sql = f"if(is_field, '{FIELD_REF_PREFIX}', '{TABLE}') || new_id"
    ordered_replacements_sql = f"sort_array(collect_list(struct(place, coalesce({replacement_sql}, mention) AS text))).text"
    resolved = (
        salted_join(references, name_lookup, join_keys, spread_by=keys)
        .join(
            target_ids, ["database_id", "table_name", "is_field", "part_name"], "left"
        )
        .groupBy(*keys)
        .agg(
            F.expr(f"{ordered_replacements_sql} AS replacements"),
            F.expr(
                "sort_array(collect_set(mention) FILTER (WHERE new_id IS NULL)) AS unmapped"
            ),
        )
    )
    joined = objects.drop("mentions").join(resolved, list(keys), "left")
    return joined.withColumn("unmapped", F.coalesce("unmapped", F.array()))


def _parts(tables: DataFrame, table_id_col: str, fields_col: str) -> DataFrame:
    """Explode table metadata into one row per table and one row per named field."""
    table_entry_sql = f"array(struct({table_id_col} AS id, '' AS name))"
    return (
        tables.selectExpr(
            "*",
            f"posexplode({table_entry_sql} || coalesce({fields_col}, array())) AS (index, part)",
        )
        .filter("part.id IS NOT NULL AND part.name IS NOT NULL")
        .withColumns(
            {
                "is_field": F.col("index") > 0,
                "part_id": F.col("part.id"),
                "part_name": F.col("part.name"),
            }
        )
        .select(
            "database_id",
            "table_name",
            table_id_col,
            "is_field",
            "part_id",
            "part_name",
        )
    )
