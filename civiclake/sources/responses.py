"""Parsers for raw responses from APIs that return lists.

Fetchers only need to store what they receive. They write JSON Lines to a ``responses`` directory, one
line per response: ``response_id`` (increasing), ``kind``, ``parent``, ``table_id``, ``fetched_at`` and
``body`` as a string. The items in each body become the source rows that downstream jobs read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions import variants
from civiclake.operators.columns import conform_to_schema
from civiclake.sources.schemas import SCHEMAS, SNAPSHOTS

RESPONSE_SCHEMA = """
    response_id bigint, kind string, parent string, table_id string, fetched_at timestamp_ntz, body string
"""

# JSON path to the item array for each response kind.
OBJECT_LIST_PATHS = {
    "identity_user": "$",
    "help_category": "$.categories.items",
    "help_article": "$.articles.items",
    "bi_user": "$.data",
    "bi_table": "$.tables",
    "bi_card": "$",
    "bi_dashboard": "$",
}
ITEM_LIST_PATHS = {
    "sheet_record": "$.records",
    "deployment": "$.items",
    "invoice": "$",
    "invoice_line": "$",
    **OBJECT_LIST_PATHS,
}
# Response kinds whose entire body is a single item.
SINGLE_DOCUMENT_KINDS = ("sheet_tables", "sheet_columns")
# Item kinds that other rows reference by integer id.
KINDS_REQUIRING_ID = ("sheet_record", "invoice", "invoice_line")

_RESOURCE_SCHEMA = """struct<
    apiVersion: string, kind: string, metadata: struct<namespace: string, name: string>,
    spec: struct<host: string, image: string>,
    status: struct<
        version: string,
        conditions: array<struct<type: string, status: string, message: string, lastTransitionTime: string>>
    >
>"""


def with_items(responses_df: DataFrame) -> DataFrame:
    """Parse each response body into an ``items`` array, which is null if the response is invalid.

    A response is invalid if its kind is unknown, its item array is missing, or any item lacks a required id.
    """
    doc, kind = F.col("doc"), F.col("kind")
    items_col = F.when(
        kind.isin(*SINGLE_DOCUMENT_KINDS) & F.isnotnull(doc), F.array(doc)
    )
    for name, path in ITEM_LIST_PATHS.items():
        items_col = items_col.when(
            kind == name, variants.get_path(doc, path, variants.ARRAY)
        )
    has_required_ids = ~kind.isin(*KINDS_REQUIRING_ID) | F.forall(
        "listed", lambda item: F.isnotnull(_id(item))
    )
    return (
        responses_df.withColumn("doc", variants.parse_once("body"))
        .withColumn("listed", items_col)
        .withColumn("items", F.when(has_required_ids, F.col("listed")))
        .drop("doc", "listed")
    )


def explode_items(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per ``item``, with ``seq`` set to ``first_seq`` plus the item's index."""
    exploded_df = responses_df.select("*", F.posexplode("items").alias("index", "item"))
    return exploded_df.withColumn("seq", F.col("first_seq") + F.col("index")).drop(
        "items", "body", "index"
    )


def sheet_records_of(items: DataFrame) -> DataFrame:
    """Parse spreadsheet records from ``{"id": ..., "fields": {...}}``. ``parent`` holds the document id."""
    fields = variants.as_json(_item_field("fields"))
    return items.withColumns(
        {"doc_id": F.col("parent"), "record_id": _id(), "fields": fields}
    )


def deployments_of(items: DataFrame) -> DataFrame:
    """Parse cluster resources. The fetch timestamp identifies the poll."""
    resource = variants.cast_to_schema(F.col("item"), _RESOURCE_SCHEMA)
    return items.select("seq", "fetched_at", resource.alias("resource")).selectExpr(
        "seq",
        "fetched_at AS polled_at",
        "resource.apiVersion AS api_version",
        "resource.*",
    )


def invoices_of(items: DataFrame) -> DataFrame:
    """Parse invoices. The accounting system encodes missing values as ``false``, which is converted to null."""
    string_fields = (
        "name",
        "move_type",
        "invoice_date",
        "invoice_date_due",
        "create_date",
        "status_in_payment",
    )
    return items.select(
        "seq",
        "response_id",
        _id().alias("id"),
        *[variants.as_string(_item_field(name)).alias(name) for name in string_fields],
        _relation_field("partner_id").alias("partner_id"),
        variants.cast_to_schema(_item_field("line_ids"), "array<bigint>").alias(
            "line_ids"
        ),
        variants.as_boolean(_item_field("is_csv_generated")).alias("is_csv_generated"),
    ).fillna("", "move_type")


def invoice_lines_of(items: DataFrame) -> DataFrame:
    """Parse invoice lines, handling missing values the same way as for invoices."""
    return items.select(
        "seq",
        "response_id",
        _id().alias("id"),
        variants.as_string(_item_field("name")).alias("name"),
        *[
            variants.as_number(_item_field(name)).alias(name)
            for name in ("debit", "credit")
        ],
        _relation_field("account_id").alias("account_id"),
    )


def api_objects_of(items: DataFrame) -> DataFrame:
    """Serialise items from the smaller services to JSON strings in ``body``."""
    return items.withColumn("body", variants.as_json("item"))


# Maps each source to its item kinds and parser.
SOURCE_PARSERS: dict[str, tuple[Sequence[str], Callable[[DataFrame], DataFrame]]] = {
    "sheet_records": (["sheet_record"], sheet_records_of),
    "deployments": (["deployment"], deployments_of),
    "invoices": (["invoice"], invoices_of),
    "invoice_lines": (["invoice_line"], invoice_lines_of),
    "api_objects": ([*OBJECT_LIST_PATHS, *SINGLE_DOCUMENT_KINDS], api_objects_of),
}


def landed_schema(name: str) -> str:
    """Return a source's landing schema. Snapshots include lineage columns to identify each row's latest version."""
    return (
        f"{SCHEMAS[name]}, response_id bigint, seq bigint"
        if name in SNAPSHOTS
        else SCHEMAS[name]
    )


def split_by_source(responses_df: DataFrame) -> dict[str, DataFrame]:
    """Split response items into one DataFrame per source, in its landing schema. Requires a ``first_seq`` column."""
    items = explode_items(responses_df)
    return {
        name: conform_to_schema(
            parser(items.filter(F.col("kind").isin(*kinds))), landed_schema(name)
        )
        for name, (kinds, parser) in SOURCE_PARSERS.items()
    }


def _item_field(name: str) -> Column:
    return variants.get_path("item", f"$.{name}")


def _id(item: Column | str = "item") -> Column:
    return variants.as_integer(variants.get_path(item, "$.id"))


def _relation_field(name: str) -> Column:
    """Parse a foreign key reference encoded as ``[id, name]`` into a struct."""
    pair = variants.cast_to_schema(_item_field(name), variants.ARRAY)
    ref = F.struct(
        variants.as_integer(F.get(pair, 0)).alias("id"),
        variants.as_string(F.get(pair, 1)).alias("name"),
    )
    return F.when(F.isnotnull(pair), ref)
