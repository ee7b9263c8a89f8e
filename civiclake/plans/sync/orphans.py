"""Find orphaned spreadsheet rows for manual review, since the sync jobs never delete rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions.variants import json_object
from civiclake.operators.columns import union_all
from civiclake.operators.keyed import pair_latest_records
from civiclake.plans.platforms.inventory import INVENTORY, read_latest_poll
from civiclake.plans.sync.content import (
    ARTICLES,
    PROPOSALS,
    extract_collection_articles,
    read_tenant_proposals,
)
from civiclake.plans.sync.prospects import PROSPECTS, extract_identity_users
from civiclake.plans.sync.target import SyncTarget
from civiclake.sources.landing import read_source


def sync_orphans(
    spark: SparkSession,
    source_dir: str,
    *,
    collection: str = defaults.HELP_COLLECTION,
    tenant: str = defaults.PROPOSAL_TENANT,
) -> DataFrame:
    """Return the spreadsheet's prospects, articles, proposals and platforms that are no longer in their source.

    Returns one row per table and ``key`` (a JSON object), with the ``seq`` and ``notes`` of its latest
    record. Any notes should be reviewed before the row is deleted.
    """
    sheet_records = read_source(spark, source_dir, "sheet_records")
    api_objects = read_source(spark, source_dir, "api_objects")

    def find_orphans(target: SyncTarget, source: DataFrame) -> DataFrame:
        stored = target.landed(sheet_records, "notes")
        return (
            pair_latest_records(stored, source.select(*target.keys, "seq"), target.keys)
            .filter("incoming IS NULL")
            .select(
                F.lit(target.table_id).alias("table_id"),
                json_object(*target.keys).alias("key"),
                "stored.*",
            )
        )

    return union_all(
        [
            find_orphans(PROSPECTS, extract_identity_users(api_objects)),
            find_orphans(
                ARTICLES, extract_collection_articles(api_objects, collection)
            ),
            find_orphans(PROPOSALS, read_tenant_proposals(spark, source_dir, tenant)),
            find_orphans(INVENTORY, read_latest_poll(spark, source_dir)),
        ]
    )
