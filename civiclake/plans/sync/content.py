"""Sync help articles and proposals to the shared spreadsheet. Neither job deletes rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions.dates import timestamp_literal
from civiclake.operators.keyed import get_latest_records
from civiclake.operators.skew import find_hot_keys, salted_join
from civiclake.plans.sync.target import SyncTarget
from civiclake.plans.tenants.entities import read_platform_records
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import parse_api_objects, read_source, verify_sources

ARTICLES = SyncTarget(
    "Articles",
    keys=["article_id"],
    cells={
        "article_id": "Text",
        "category": "Text",
        "updated": "Text",
        "published": "Bool",
        "url": "Text",
        "name": "Text",
    },
    needs_key=True,
)
PROPOSALS = SyncTarget(
    "Proposals",
    keys=["proposal_id"],
    cells={
        "proposal_id": "Int",
        "space_slug": "Text",
        "title": "Text",
        "body": "Text",
        "url": "Text",
        "translated_state": "Text",
        "first_category": "Text",
        "comments_count": "Int",
        "endorsements_count": "Int",
        "imported_at": "DateTime:",
    },
    needs_key=True,
)

_CATEGORY_SCHEMA = "struct<id: string, name: string>"
_ARTICLE_SCHEMA = "struct<id: string, name: string, status: string, updatedAt: string, publicUrl: string>"


def extract_collection_articles(api_objects: DataFrame, collection: str) -> DataFrame:
    """Return the parseable articles in a help collection's categories, mapped to the articles table schema."""
    categories, articles = _parse_help_objects(api_objects, collection)
    category_names = get_latest_records(
        categories.selectExpr("doc.id AS parent", "doc.name AS category", "seq"),
        ["parent"],
    ).drop("seq")
    hot_keys = find_hot_keys(api_objects.filter("kind = 'help_article'"), ["parent"])
    return (
        salted_join(
            articles,
            category_names,
            ["parent"],
            spread_by=["seq"],
            how="inner",
            hot_keys=hot_keys,
        )
        .filter("doc.id IS NOT NULL")
        .selectExpr(
            "doc.id AS article_id",
            "category",
            "doc.updatedAt AS updated",
            "doc.status <=> 'published' AS published",
            "doc.publicUrl AS url",
            "doc.name",
            "seq",
        )
    )


def read_tenant_proposals(
    spark: SparkSession, source_dir: str, tenant: str
) -> DataFrame:
    """Read a tenant's proposals, keyed by ``proposal_id``. The key is unique, so ``seq`` is a constant."""
    proposals = read_platform_records(spark, source_dir, "proposal").filter(
        F.col("client") == tenant
    )
    return proposals.withColumnRenamed("id", "proposal_id").withColumn("seq", F.lit(0))


def help_articles_sync(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    collection: str = defaults.HELP_COLLECTION,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Upsert the articles of a help collection, with their category names, into the articles table."""
    verify_sources(spark, source_dir, "api_objects", "sheet_records")
    warehouse = Warehouse(spark, output_dir)
    api_objects = read_source(spark, source_dir, "api_objects")
    incoming = extract_collection_articles(api_objects, collection)
    categories, articles = _parse_help_objects(api_objects, collection)
    malformed = (
        categories.filter("doc.id IS NULL")
        .drop("doc")
        .union(articles.filter("doc.id IS NULL").drop("doc"))
    )
    synced, _ = run_concurrently(
        spark,
        [
            lambda: _sync(ARTICLES, source_dir, warehouse, incoming, run_time),
            lambda: warehouse.report("unreadable_help_objects", malformed),
        ],
    )
    return synced


def proposal_sync(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    tenant: str = defaults.PROPOSAL_TENANT,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Upsert one tenant's proposals into the proposals table, setting ``imported_at`` to the run time."""
    verify_sources(spark, source_dir, "platform_records", "sheet_records")
    proposals = read_tenant_proposals(spark, source_dir, tenant).withColumn(
        "imported_at", timestamp_literal(run_time)
    )
    incoming = proposals.select(*PROPOSALS.cells, "seq")
    return _sync(
        PROPOSALS, source_dir, Warehouse(spark, output_dir), incoming, run_time
    )


def _parse_help_objects(
    api_objects: DataFrame, collection: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the categories of the given collection and the articles of all collections."""
    categories = parse_api_objects(
        api_objects, "help_category", _CATEGORY_SCHEMA
    ).filter(F.col("parent") == collection)
    return categories, parse_api_objects(api_objects, "help_article", _ARTICLE_SCHEMA)


def _sync(
    target: SyncTarget,
    source_dir: str,
    warehouse: Warehouse,
    incoming: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Merge the incoming rows into the target, enqueue the changed rows, and save the result."""
    stored = target.stored(
        read_source(warehouse.spark, source_dir, "sheet_records"), warehouse
    )
    merged = checkpoint(target.merge(stored, incoming).drop("stored", "incoming"))
    target.hand_over(warehouse, merged, run_time)
    target.save(warehouse, merged)
    return merged.select(*target.columns)
