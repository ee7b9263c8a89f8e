"""Flatten polled cluster resources and detect platform outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import strip
from civiclake.operators.keyed import get_latest_records
from civiclake.sources.landing import read_source

PLATFORM_KEYS = ("namespace", "name")
# Columns stripped of whitespace in both the polls and the inventory before they are compared.
COMPARISON_COLUMNS = (*PLATFORM_KEYS, "host", "version", "image")


def flatten_deployments(deployments: DataFrame) -> DataFrame:
    """Extract the readiness, version and image name of each polled resource, filling nulls with defaults.

    Readiness comes from the last ``Ready`` condition. The version falls back to the image tag. The image
    reference is truncated at the first colon, so a registry with a port yields the registry's host as the name.
    """
    tag = "if(contains(spec.image, ':'), substring_index(spec.image, ':', -1), null)"
    return (
        deployments.selectExpr(
            "*",
            "try_element_at(filter(status.conditions, c -> c.type = 'Ready'), -1) AS readiness",
        )
        .selectExpr(
            "seq",
            "polled_at",
            "metadata.namespace",
            "metadata.name",
            "spec.host",
            "coalesce(readiness.status, 'Unknown') AS ready",
            "readiness.message AS status_message",
            f"coalesce(nullif(status.version, ''), {tag}) AS version",
            "readiness.last_transition_time",
            "substring_index(substring_index(spec.image, ':', 1), '/', -1) AS image",
        )
        .fillna("")
    )


def normalise_deployments(deployments: DataFrame) -> DataFrame:
    """Flatten the deployments and strip whitespace from the comparison columns."""
    return flatten_deployments(deployments).withColumns(
        {name: strip(name) for name in COMPARISON_COLUMNS}
    )


def deployment_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one flat row per polled resource, without stripping whitespace or deduplicating."""
    return flatten_deployments(read_source(spark, source_dir, "deployments"))


def platform_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per outage (consecutive polls in which a platform was not ready), with its starting version.

    ``recovered_at`` is the time of the next poll that found the platform ready, or null while it is still down.
    A poll that does not list the platform neither starts nor ends an outage.
    """
    polls = normalise_deployments(read_source(spark, source_dir, "deployments"))
    observations = get_latest_records(
        polls.select(*PLATFORM_KEYS, "polled_at", "seq", "ready", "version"),
        [*PLATFORM_KEYS, "polled_at"],
    )
    next_ready = "min(if(ready = 'True', polled_at, null)) OVER (PARTITION BY namespace, name ORDER BY polled_at DESC)"
    return (
        observations.withColumn("recovered_at", F.expr(next_ready))
        .filter("ready != 'True'")
        .groupBy(*PLATFORM_KEYS, "recovered_at")
        .agg(
            F.expr("min(polled_at) AS down_since"),
            F.expr("count(*) AS polls"),
            F.expr("min_by(version, polled_at) AS version"),
        )
        .select(*PLATFORM_KEYS, "down_since", "recovered_at", "polls", "version")
    )
