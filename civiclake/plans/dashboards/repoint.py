"""Repoint copied cards and dashboards from a template database to the tenant's database."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions import variants
from civiclake.operators.skew import salted_join
from civiclake.plans.dashboards.objects import (
    read_latest_objects,
    get_integer_at_path,
    read_tables,
    read_schema_tables,
    read_tenant_databases,
)
from civiclake.plans.dashboards.rewriting import (
    FIELD_REF_PREFIX,
    TABLE,
    sorted_distinct,
    id_of,
    extract_referenced_ids,
    mentions,
    replace_references,
    with_replacements,
)
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import verify_sources


def inspect_cards(cards: DataFrame) -> DataFrame:
    """Add each card's ``dataset_query`` as compact JSON and its table and field references as ``mentions``."""
    query = variants.as_json(variants.get_path("doc", "$.dataset_query"))
    return cards.withColumn("dataset_query", query).withColumn(
        "mentions", mentions("dataset_query")
    )


def repoint_cards(
    cards: DataFrame, keys: Sequence[str], tables: DataFrame
) -> DataFrame:
    """Repoint the ``doc`` and ``dataset_query`` of inspected cards to their ``database_id``.

    References with no match are left unchanged and listed in ``unmapped``.
    """
    database = F.expr("database_id::variant")
    return (
        with_replacements(cards, keys, tables)
        .withColumn(
            "query", replace_references(F.col("dataset_query"), F.col("replacements"))
        )
        .withColumn("query", variants.parse("query"))
        .withColumn("query", variants.with_members(F.col("query"), database=database))
        .withColumns(
            {
                "doc": variants.with_members(
                    F.col("doc"), database_id=database, dataset_query=F.col("query")
                ),
                "dataset_query": variants.as_text(F.col("query")),
            }
        )
        .drop("query", "replacements")
    )


def inspect_dashboards(dashboards: DataFrame) -> DataFrame:
    """Add ``source_databases``, ``card_ids``, ``filters``, ``mentions`` and ``status``, derived from the card tiles.

    Text tiles have no database and are ignored. Only dashboards with exactly one source database can be repointed.
    """
    return (
        dashboards.withColumn(
            "tiles",
            F.transform(_tiles(), lambda tile: F.when(_has_database(tile), tile)),
        )
        .withColumns(
            {
                "source_databases": sorted_distinct(
                    F.transform("tiles", _tile_database_id)
                ),
                "card_ids": sorted_distinct(
                    F.transform(
                        "tiles", lambda tile: get_integer_at_path(tile, "$.card.id")
                    )
                ),
                "filters": variants.as_json(
                    F.transform("tiles", _tile_parameter_mappings)
                ),
            }
        )
        .withColumn("mentions", mentions("filters"))
        .selectExpr(
            "* EXCEPT (tiles)",
            "CASE size(source_databases) WHEN 0 THEN 'empty' WHEN 1 THEN 'switched' ELSE 'mixed' END AS status",
        )
    )


def repoint_dashboards(
    dashboards: DataFrame, keys: Sequence[str], tables: DataFrame
) -> DataFrame:
    """Repoint the ``doc`` and ``filters`` of inspected single-database dashboards to their ``database_id``."""
    database = F.expr("database_id::variant")
    empty_filters = F.expr("parse_json('[]')")

    def repoint_tile(tile: Column, filters: Column) -> Column:
        card = variants.with_members(
            variants.get_path(tile, "$.card"), database_id=database
        )
        filters = F.when(variants.is_absent(filters), empty_filters).otherwise(filters)
        repointed = variants.with_members(tile, card=card, parameter_mappings=filters)
        return F.when(_has_database(tile), repointed).otherwise(tile)

    with_source_database = dashboards.withColumn(
        "source_database", F.get("source_databases", 0)
    )
    return (
        with_replacements(with_source_database, keys, tables)
        .withColumn(
            "filters", replace_references(F.col("filters"), F.col("replacements"))
        )
        .withColumn(
            "doc",
            transform_tiles(
                lambda tiles: F.zip_with(
                    tiles, variants.parse("filters", variants.ARRAY), repoint_tile
                )
            ),
        )
        .drop("replacements", "source_database")
    )


def transform_tiles(transform_fn: Callable[[Column], Column]) -> Column:
    """Return the dashboard's ``doc`` with ``transform_fn`` applied to its tile array."""
    return variants.with_members(
        F.col("doc"), dashcards=F.to_variant_object(transform_fn(_tiles()))
    )


def read_dashboard_cards(
    spark: SparkSession, source_dir: str, dashboards: DataFrame, *owner_keys: str
) -> DataFrame:
    """Read and inspect the cards used by inspected dashboards, deduplicated per ``owner_keys``."""
    card_refs = dashboards.selectExpr(
        *owner_keys, "database_id", "explode(card_ids) AS card_id"
    ).distinct()
    cards = read_latest_objects(spark, source_dir, "bi_card").selectExpr(
        "id AS card_id", "doc"
    )
    return inspect_cards(card_refs.join(cards, "card_id"))


def card_repoint(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    schema: str = defaults.TARGET_SCHEMA,
) -> DataFrame:
    """Repoint every card copied for a registered tenant to that tenant's database.

    Writes ``repointed_cards`` and reports ids with no match in ``unmapped_card_ids``.
    """
    tables, cards = _read_checkpointed_inputs(
        spark, source_dir, schema, "bi_card", inspect_cards
    )
    warehouse = Warehouse(spark, output_dir)
    repointed = repoint_cards(
        cards.withColumnRenamed("id", "card_id"), ["card_id"], tables
    )
    published = warehouse.publish("repointed_cards", with_body(repointed))
    warehouse.report("unmapped_card_ids", unmapped_ids(published, "client", "card_id"))
    query = F.expr("coalesce(dataset_query, '')")
    return published.select(
        "card_id",
        "client",
        "database_id",
        "dataset_query",
        sorted_distinct(extract_referenced_ids(query, TABLE)).alias("table_ids"),
        sorted_distinct(extract_referenced_ids(query, FIELD_REF_PREFIX)).alias(
            "field_ids"
        ),
        F.expr("bigint(size(unmapped)) AS unmapped"),
    )


def dashboard_repoint(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    schema: str = defaults.TARGET_SCHEMA,
) -> DataFrame:
    """Repoint every dashboard copied for a registered tenant, including its cards and filters.

    Writes ``repointed_dashboards`` and ``repointed_dashboard_cards``. Dashboards with multiple source databases
    are ambiguous, so they are left unchanged and reported in ``mixed_dashboards``.
    """
    tables, copies = _read_checkpointed_inputs(
        spark, source_dir, schema, "bi_dashboard", inspect_dashboards
    )
    warehouse = Warehouse(spark, output_dir)
    dashboards = copies.withColumnRenamed("id", "dashboard_id")
    eligible_dashboards = dashboards.filter("status = 'switched'")

    def write_dashboards() -> DataFrame:
        repointed = repoint_dashboards(eligible_dashboards, ["dashboard_id"], tables)
        all_dashboards = repointed.unionByName(
            dashboards.filter("status != 'switched'"), allowMissingColumns=True
        )
        return warehouse.publish("repointed_dashboards", with_body(all_dashboards))

    def write_cards() -> DataFrame:
        cards = checkpoint(
            read_dashboard_cards(spark, source_dir, eligible_dashboards, "client")
        )
        repointed = repoint_cards(cards, ["client", "card_id"], tables)
        return warehouse.publish("repointed_dashboard_cards", with_body(repointed))

    mixed_dashboards = dashboards.filter("status = 'mixed'").select(
        "client", "dashboard_id", "source_databases"
    )
    published, *_ = run_concurrently(
        spark,
        [
            write_dashboards,
            write_cards,
            lambda: warehouse.report("mixed_dashboards", mixed_dashboards),
        ],
    )
    return published.select(
        "dashboard_id",
        "client",
        "status",
        "source_databases",
        "card_ids",
        sorted_distinct(extract_referenced_ids("filters", FIELD_REF_PREFIX)).alias(
            "filter_field_ids"
        ),
    )


def card_field_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count references per card and field id, and flag whether the field still exists in any table."""
    usage_counts = checkpoint(
        inspect_cards(read_latest_objects(spark, source_dir, "bi_card"))
        .select(
            "id",
            F.explode(extract_referenced_ids("dataset_query", FIELD_REF_PREFIX)).alias(
                "field_id"
            ),
        )
        .groupBy("id", "field_id")
        .count()
    )
    known_fields = (
        read_tables(spark, source_dir)
        .selectExpr("explode(fields.id) AS field_id", "true AS known")
        .distinct()
    )
    return salted_join(
        usage_counts, known_fields, ["field_id"], spread_by=["id"]
    ).selectExpr(
        "id AS card_id", "field_id", "count AS uses", "known IS NOT NULL AS known"
    )


def with_body(objects: DataFrame) -> DataFrame:
    """Serialise ``doc`` to a JSON ``body`` that can be sent back to the dashboard tool."""
    return objects.withColumn("body", variants.as_json("doc")).drop("doc")


def unmapped_ids(repointed: DataFrame, *keys: str) -> DataFrame:
    """Return one row per unmapped reference with its ``kind`` (table or field) and ``unmapped_id``."""
    reference = F.col("mention")
    return repointed.selectExpr(*keys, "explode(unmapped) AS mention").select(
        *keys,
        F.when(reference.startswith(FIELD_REF_PREFIX), "field")
        .otherwise("table")
        .alias("kind"),
        id_of(reference).alias("unmapped_id"),
    )


def _read_checkpointed_inputs(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    kind: str,
    inspect_fn: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Read the tables and registered tenants' objects of the given kind, checkpointed to avoid repeated parsing."""
    tables = read_schema_tables(spark, source_dir, schema)
    verify_sources(spark, source_dir, "api_objects", "tenants")
    objects = read_latest_objects(spark, source_dir, kind).withColumnRenamed(
        "parent", "client"
    )
    copies = objects.join(read_tenant_databases(spark, source_dir), "client")
    return run_concurrently(
        spark, [lambda: checkpoint(tables), lambda: checkpoint(inspect_fn(copies))]
    )


def _tiles() -> Column:
    return F.expr(
        f"coalesce(try_variant_get(doc, '$.dashcards', '{variants.ARRAY}'), array())"
    )


def _tile_database_id(tile: Column) -> Column:
    return get_integer_at_path(tile, "$.card.database_id")


def _has_database(tile: Column) -> Column:
    return F.isnotnull(_tile_database_id(tile))


def _tile_parameter_mappings(tile: Column) -> Column:
    return variants.get_path(tile, "$.parameter_mappings")
