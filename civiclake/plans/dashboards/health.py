"""Detect cards with broken dependencies so they can be fixed before being copied to every tenant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.chains import distance_to_broken_link
from civiclake.operators.columns import union_all
from civiclake.operators.skew import salted_join
from civiclake.plans.dashboards.objects import read_latest_objects, read_tables
from civiclake.plans.dashboards.repoint import inspect_cards
from civiclake.plans.dashboards.rewriting import (
    FIELD_REF_PREFIX,
    TABLE,
    extract_base_card_ids,
)
from civiclake.scratch import checkpoint


def broken_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cards that depend, directly or transitively, on a missing table, field or card.

    ``steps`` is 1 for a card that references the missing object directly and increases by one for each
    intermediate card, so the cards with ``steps = 1`` are the ones to fix.
    """
    base_refs = F.transform(
        extract_base_card_ids("dataset_query"),
        lambda card_id: F.format_string("card__%d", card_id),
    )
    dependencies = F.array_union("mentions", base_refs)
    cards = checkpoint(
        inspect_cards(read_latest_objects(spark, source_dir, "bi_card")).select(
            "id", "parent", dependencies.alias("needs")
        )
    )
    table_refs_sql = f"array('{TABLE}' || table_id) || coalesce(transform(fields, f -> '{FIELD_REF_PREFIX}' || f.id), array())"
    valid_refs = union_all(
        [
            cards.selectExpr("'card__' || id AS needed", "id AS target"),
            read_tables(spark, source_dir)
            .selectExpr(f"explode({table_refs_sql}) AS needed")
            .distinct(),
        ]
    ).withColumn("found", F.lit(True))
    edges = (
        salted_join(
            cards.selectExpr("id AS node", "explode(needs) AS needed"),
            valid_refs,
            ["needed"],
            ["node"],
        )
        .selectExpr("node", "target", "found IS NULL AS broken")
        .filter("broken OR target IS NOT NULL")
    )
    distances = distance_to_broken_link(edges).selectExpr("node AS id", "distance")
    return cards.join(distances, "id").selectExpr(
        "id AS card_id", "parent AS client", "distance AS steps"
    )
