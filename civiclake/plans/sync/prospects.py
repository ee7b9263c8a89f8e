"""Sync identity service users to the prospects table and detect new prospects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions import variants
from civiclake.functions.dates import from_epoch_seconds
from civiclake.functions.text import match_key
from civiclake.operators.keyed import join_null_safe, anti_join
from civiclake.plans.sync.target import SyncTarget
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.outbox import Outbox
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import parse_api_objects, read_source, verify_sources

PERSON_KEYS = ("email", "prenom", "nom")
PROSPECTS = SyncTarget(
    "Prospects",
    keys=PERSON_KEYS,
    cells={
        "email": "Text",
        "prenom": "Text",
        "nom": "Text",
        "email_verifie": "Bool",
        "date_de_creation": "Text",
        "structure": "Text",
    },
)

_USER_SCHEMA = """struct<
    email: string, firstName: string, lastName: string, emailVerified: variant, createdTimestamp: variant,
    attributes: struct<structure: array<string>>
>"""


def extract_identity_users(api_objects: DataFrame) -> DataFrame:
    """Return the parseable identity service users, mapped to the prospects table schema."""
    created_ms = variants.as_number(F.col("doc.createdTimestamp"), "decimal(24,3)")
    created_date = from_epoch_seconds(created_ms / 1000).cast("date")
    return (
        parse_api_objects(api_objects, "identity_user", _USER_SCHEMA)
        .filter("doc IS NOT NULL")
        .select(
            "doc.email",
            F.expr("doc.firstName AS prenom"),
            F.expr("doc.lastName AS nom"),
            variants.as_boolean(F.col("doc.emailVerified")).alias("email_verifie"),
            F.date_format(created_date, "dd-MM-yyyy").alias("date_de_creation"),
            F.expr("get(doc.attributes.structure, 0) AS structure"),
            "seq",
        )
    )


def normalise_person_keys(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` plus the email and names, normalised to ignore case and surrounding whitespace."""
    return df.select(
        *extra_cols, *[match_key(name).alias(name) for name in PERSON_KEYS]
    )


def enqueue_new_prospects(warehouse: Warehouse, prospects: DataFrame) -> None:
    """Enqueue one notification per prospect, skipping those already posted to the outbox."""
    prospect_outbox(warehouse).post(
        prospects, PERSON_KEYS, variants.json_object(*PERSON_KEYS)
    )


def prospect_outbox(warehouse: Warehouse) -> Outbox:
    return Outbox(warehouse, "new_prospects")


def new_prospects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the identity service users not yet in the prospects table, with normalised keys."""
    users = extract_identity_users(read_source(spark, source_dir, "api_objects"))
    existing = PROSPECTS.landed(read_source(spark, source_dir, "sheet_records"))
    return anti_join(
        normalise_person_keys(users, "seq"),
        normalise_person_keys(existing),
        PERSON_KEYS,
    )


def prospect_sync(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Upsert identity service users into the prospects table and enqueue notifications for new prospects.

    The upsert matches on exact keys, but a prospect is new only if no stored row has the same normalised key.
    """
    verify_sources(spark, source_dir, "api_objects", "sheet_records")
    warehouse = Warehouse(spark, output_dir)
    api_objects = read_source(spark, source_dir, "api_objects")
    stored = PROSPECTS.stored(
        read_source(spark, source_dir, "sheet_records"), warehouse
    )

    upserted = PROSPECTS.merge(stored, extract_identity_users(api_objects))
    merged = checkpoint(
        upserted.withColumn("was_stored", F.isnotnull("stored")).drop(
            "stored", "incoming"
        )
    )
    existing_keys = normalise_person_keys(merged.filter("was_stored"))
    new_keys = anti_join(
        normalise_person_keys(merged.filter("NOT was_stored")),
        existing_keys,
        PERSON_KEYS,
    )

    malformed = (
        parse_api_objects(api_objects, "identity_user", _USER_SCHEMA)
        .filter("doc IS NULL")
        .drop("doc")
    )
    run_concurrently(
        spark,
        [
            lambda: warehouse.report("unreadable_identity_users", malformed),
            lambda: enqueue_new_prospects(warehouse, new_keys),
            lambda: PROSPECTS.hand_over(warehouse, merged, run_time),
        ],
    )
    PROSPECTS.save(warehouse, merged)

    normalised_cols = {f"clean_{name}": match_key(name) for name in PERSON_KEYS}
    existing_lookup = (
        existing_keys.toDF(*normalised_cols).distinct().withColumn("known", F.lit(True))
    )
    return join_null_safe(
        merged.withColumns(normalised_cols),
        existing_lookup,
        list(normalised_cols),
        "left",
    ).selectExpr(*PROSPECTS.columns, "known IS NULL AS notified")
