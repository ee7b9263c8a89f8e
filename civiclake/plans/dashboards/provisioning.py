"""Provision localised copies of the template dashboards, repointed to each tenant's database."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions import variants
from civiclake.functions.text import capitalize, task_slug
from civiclake.operators.bounded import broadcast_if_small
from civiclake.operators.chains import shortest_distances
from civiclake.operators.columns import union_all
from civiclake.operators.keyed import get_latest_records
from civiclake.operators.skew import estimate_task_count
from civiclake.plans.dashboards.alerts import build_recipient_lists, resolve_addresses
from civiclake.plans.dashboards.objects import (
    read_latest_objects,
    get_integer_at_path,
    read_schema_tables,
)
from civiclake.plans.dashboards.repoint import (
    inspect_dashboards,
    repoint_dashboards,
    with_body,
    transform_tiles,
)
from civiclake.plans.dashboards.rewriting import (
    extract_base_card_ids,
    mentions,
    replace_base_cards,
    replace_references,
    with_replacements,
)
from civiclake.scratch import checkpoint, scratch_folder, stage
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, verify_sources

DEFAULT_LANGUAGE = "fr"
NAME_COLUMNS = ("sub_collection", "global_dashboard", "local_dashboard")
# Display names of the collection and its two dashboards, by language.
LOCALISED_NAMES = {
    "fr": (
        "Tableaux de bord génériques",
        "Tableau de bord global 🌍",
        "Tableau de bord local 📍",
    ),
    "nl": ("Generieke dashboards", "Globaal dashboard 🌍", "Lokaal dashboard 📍"),
    "en": ("Generic dashboards", "Global dashboard 🌍", "Local dashboard 📍"),
    "de": ("Generische Dashboards", "Globales Dashboard 🌍", "Lokales Dashboard 📍"),
}
# The moderation dashboard has its own collection and is not translated.
MODERATION_COLLECTION = "Analyse utilisateurs"
MODERATION_DASHBOARD = "Modération"
# The visits alert is evaluated on Mondays at 09:00 and is sent if its card returns a row.
ALERT_CONDITION = "has_result"
ALERT_SCHEDULE = "0 0 9 ? * MON"
ALERT_TIME_ZONE = "Europe/Paris"

_TEMPLATE_SOURCE = "template_objects"
_COPY_KEYS = ["client", "role"]


def with_localised_names(tenants: DataFrame) -> DataFrame:
    """Add localised name columns, falling back to the default language if the tenant's is unknown or null."""
    name_exprs = {}
    for index, column in enumerate(NAME_COLUMNS):
        cases = " ".join(
            f"WHEN '{language}' THEN '{names[index]}'"
            for language, names in LOCALISED_NAMES.items()
        )
        name_exprs[column] = F.expr(
            f"CASE language {cases} ELSE '{LOCALISED_NAMES[DEFAULT_LANGUAGE][index]}' END"
        )
    return tenants.withColumns(name_exprs)


def dashboard_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each tenant's localised dashboard names and its scheduler task and display names."""
    return with_localised_names(read_source(spark, source_dir, "tenants")).select(
        "client",
        *NAME_COLUMNS,
        task_slug(F.expr("'copy_' || global_dashboard")).alias("task_name"),
        capitalize("client").alias("display_name"),
    )


def dashboard_provisioning(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    schema: str = defaults.TARGET_SCHEMA,
) -> DataFrame:
    """Copy the template dashboards and the visits alert for every tenant and return a status report.

    The latest ``dashboard_templates`` record per role and language references an object in ``template_objects``:
    a dashboard for global, local and moderation, or a card for alert. Languages with no template use the default's.

    Each copy includes its cards and their transitive base cards, with all table and field ids remapped to the
    tenant's database. Copy ids are derived from tenant, role and template, so reruns are idempotent.
    The results overwrite ``dashboards`` and ``cards`` under ``provisioning``.

    A copy is ``provisioned`` only if it has no missing cards or unmapped ids, and only provisioned alerts are
    written to ``alerts``. Any other ``status`` in ``copies`` gives the failure reason; other copies are unaffected.
    """
    tables = read_schema_tables(spark, source_dir, schema, _TEMPLATE_SOURCE)
    verify_sources(
        spark,
        source_dir,
        "dashboard_templates",
        _TEMPLATE_SOURCE,
        "api_objects",
        "tenants",
    )
    warehouse = Warehouse(spark, output_dir).section("provisioning")
    template_cards = with_body(
        read_latest_objects(spark, source_dir, "bi_card", _TEMPLATE_SOURCE)
    )
    inputs = [tables, template_cards, _plan_copies(spark, source_dir)]
    tables, template_cards, copies = run_concurrently(
        spark, [partial(checkpoint, df) for df in inputs]
    )
    eligible_copies = copies.filter("obstacle IS NULL")
    required_cards = _resolve_card_dependencies(eligible_copies, template_cards)

    def write_dashboards() -> DataFrame:
        repointed = repoint_dashboards(
            eligible_copies.filter("role != 'alert'"), _COPY_KEYS, tables
        )
        updated_doc = variants.with_members(
            F.col("doc"), id=F.expr("copy_id::variant"), name=variants.from_text("name")
        )
        copied = repointed.withColumn(
            "doc", transform_tiles(lambda tiles: F.transform(tiles, _with_copied_card))
        )
        serialised = with_body(copied.withColumn("doc", updated_doc))
        return warehouse.publish(
            "dashboards",
            serialised.select(
                *_COPY_KEYS, "copy_id", "collection", "name", "body", "unmapped"
            ),
        )

    dashboards, cards = run_concurrently(
        spark,
        [
            write_dashboards,
            lambda: warehouse.publish(
                "cards",
                _build_card_copies(required_cards.dropna(subset="body"), tables),
            ),
        ],
    )
    totals = (
        union_all(
            [
                required_cards.selectExpr(*_COPY_KEYS, "body IS NOT NULL AS found"),
                cards,
                dashboards,
            ]
        )
        .groupBy(*_COPY_KEYS)
        .agg(
            F.expr("count_if(found) AS cards"),
            F.expr("count_if(NOT found) AS missing_cards"),
            F.expr("sum(array_size(unmapped)) AS unmapped_ids"),
        )
    )
    failure_reason_sql = "CASE WHEN missing_cards > 0 THEN 'missing_cards' WHEN unmapped_ids > 0 THEN 'unmapped_ids' END"
    report = copies.join(totals, _COPY_KEYS, "left").selectExpr(
        *_COPY_KEYS,
        "collection",
        "name",
        "template_id",
        "if(obstacle IS NULL, copy_id, null) AS copy_id",
        f"coalesce(obstacle, {failure_reason_sql}, 'provisioned') AS status",
        *[
            f"coalesce({column}, 0) AS {column}"
            for column in ("cards", "missing_cards", "unmapped_ids")
        ],
        "if(role = 'alert', size(coalesce(user_ids, array())), null) AS recipients",
    )
    report = warehouse.publish("copies", report)
    alerts = eligible_copies.join(
        report.filter("role = 'alert' AND status = 'provisioned'"),
        _COPY_KEYS,
        "left_semi",
    ).selectExpr(
        "client",
        "copy_id AS card_id",
        "user_ids",
        f"'{ALERT_SCHEDULE}' AS schedule",
        f"'{ALERT_TIME_ZONE}' AS time_zone",
        f"'{ALERT_CONDITION}' AS send_condition",
        "true AS send_once",
    )
    warehouse.publish("alerts", alerts)
    return report


def _resolve_card_dependencies(
    copies: DataFrame, template_cards: DataFrame
) -> DataFrame:
    """Return each copy's cards and their transitive dependencies, checkpointed. Missing cards have a null ``body``."""
    template_keys = ["is_alert", "template_id"]
    root_cards = copies.selectExpr(
        *template_keys, "explode(card_ids) AS node", "0 AS distance"
    ).distinct()
    edges = template_cards.select(
        F.explode(extract_base_card_ids("body")).alias("node"),
        F.expr("id AS target"),
        F.expr("1 AS hops"),
    )
    copy_targets = broadcast_if_small(
        copies.select(*_COPY_KEYS, *template_keys, "collection", "database_id")
    )
    with scratch_folder(copies.sparkSession) as scratch_dir:
        reachable = shortest_distances(
            root_cards, stage(edges, scratch_dir), scratch_dir
        ).selectExpr(*template_keys, "node AS id")
        # Never broadcast the template cards: their JSON is many times larger than Spark's file-based size estimate.
        cards = reachable.join(template_cards.hint("merge"), "id", "left").withColumn(
            "mentions", mentions("body")
        )
        return checkpoint(
            copy_targets.join(cards, template_keys).repartition(
                estimate_task_count(template_cards), "id"
            )
        )


def _build_card_copies(cards: DataFrame, tables: DataFrame) -> DataFrame:
    """Assign new card ids and repoint each card's entire body, including result columns and settings."""
    database = F.expr("database_id::variant")
    body = replace_base_cards(
        F.col("body"), lambda base_card_id: _generate_copy_id("card", base_card_id)
    )
    query = variants.with_members(
        variants.get_path("doc", "$.dataset_query"), database=database
    )
    doc = variants.with_members(
        F.col("doc"),
        id=F.expr("copy_id::variant"),
        database_id=database,
        dataset_query=query,
    )
    copied = (
        with_replacements(cards, [*_COPY_KEYS, "id"], tables)
        .withColumn("copy_id", _generate_copy_id("card", F.col("id")))
        .withColumn("body", replace_references(body, F.col("replacements")))
        .withColumn("doc", variants.parse_once("body"))
        .withColumn("doc", doc)
    )
    return with_body(copied).select(
        *_COPY_KEYS, "copy_id", "collection", "body", "unmapped"
    )


def _plan_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per tenant and role with its destination, template and any skip reason (``obstacle``)."""
    tenant_roles = with_localised_names(
        read_source(spark, source_dir, "tenants")
    ).selectExpr(
        "client",
        "database_id",
        "language",
        "collection_name",
        f"""stack(4,
            'global', sub_collection, global_dashboard,
            'local', sub_collection, local_dashboard,
            'moderation', '{MODERATION_COLLECTION}', '{MODERATION_DASHBOARD}',
            'alert', sub_collection, null
        ) AS (role, folder, name)""",
    )
    templates = read_source(spark, source_dir, "dashboard_templates").selectExpr(
        "seq",
        "role AS template_role",
        "language AS template_language",
        "object_id AS template_id",
    )
    join_condition = F.expr(
        f"role = template_role AND template_language IN (language, '{DEFAULT_LANGUAGE}')"
    )
    priority = F.expr("struct(template_language <=> language, seq)")
    selected_templates = get_latest_records(
        tenant_roles.join(templates, join_condition, "left"), _COPY_KEYS, priority
    )

    def read_template_objects(kind: str) -> DataFrame:
        objects = read_latest_objects(
            spark, source_dir, kind, _TEMPLATE_SOURCE
        ).selectExpr("id AS template_id", "doc")
        return objects.join(templates, "template_id", "left_semi")

    dashboards = inspect_dashboards(read_template_objects("bi_dashboard")).withColumn(
        "is_alert", F.lit(False)
    )
    alert_cards = read_template_objects("bi_card").selectExpr(
        "*",
        "true AS is_alert",
        "array(template_id) AS card_ids",
        "'switched' AS status",
    )
    skip_reason_sql = """
        CASE
            WHEN status IS NULL THEN 'no_template'
            WHEN status != 'switched' THEN status || '_template'
            WHEN is_alert AND user_ids IS NULL THEN 'no_recipients'
        END
    """
    return (
        selected_templates.withColumn("is_alert", F.expr("role = 'alert'"))
        .join(union_all([dashboards, alert_cards]), ["is_alert", "template_id"], "left")
        .join(
            build_recipient_lists(resolve_addresses(spark, source_dir)),
            "client",
            "left",
        )
        .withColumns(
            {
                "obstacle": F.expr(skip_reason_sql),
                "collection": F.expr("collection_name || '/' || folder"),
                "name": F.coalesce(
                    "name", variants.get_path("doc", "$.name", "string")
                ),
                "copy_id": F.when(
                    F.col("is_alert"), _generate_copy_id("card", F.col("template_id"))
                ).otherwise(_generate_copy_id("dashboard", F.col("template_id"))),
            }
        )
    )


def _generate_copy_id(kind: str, template_id: Column) -> Column:
    """Generate a deterministic id, limited to 53 bits so that JSON parsers do not lose precision."""
    return F.shiftrightunsigned(
        F.xxhash64("client", "role", F.lit(kind), template_id), 11
    )


def _with_copied_card(tile: Column) -> Column:
    card_id = get_integer_at_path(tile, "$.card.id")
    card = variants.with_members(
        variants.get_path(tile, "$.card"),
        id=_generate_copy_id("card", card_id).cast("variant"),
    )
    is_copied = F.isnotnull(card_id) & F.isnotnull(
        get_integer_at_path(tile, "$.card.database_id")
    )
    return F.when(is_copied, variants.with_members(tile, card=card)).otherwise(tile)
