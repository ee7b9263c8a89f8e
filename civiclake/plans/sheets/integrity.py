"""Primary and foreign key checks across all documents: violation reports, quality gates and quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.chains import distance_to_broken_link
from civiclake.operators.quality import find_dangling_references, require_no_violations
from civiclake.plans.sheets.cell_types import (
    REFERENCE_FAMILIES,
    list_items,
    read_reference,
)
from civiclake.plans.sheets.cells import declared_cells
from civiclake.plans.sheets.metadata import TABLE, table_definitions
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, verify_sources

RECORD_KEYS = [*TABLE, "record_id"]
TARGET_KEYS = ["doc_id", "ref_table", "target_id"]


def select_reference_targets(records: DataFrame) -> DataFrame:
    """Select the record keys, aliased to match the join keys used by references."""
    return records.selectExpr(
        "doc_id", "table_id AS ref_table", "record_id AS target_id"
    )


def sheet_primary_key_violations(
    spark: SparkSession, source_dir: str, *, gate: bool = False
) -> DataFrame:
    """Find duplicate record ids within each landed table. With ``gate``, raise if there are any.

    Versions are compared by SHA-256 digest to avoid shuffling the cell data.
    """
    violations = (
        read_source(spark, source_dir, "sheet_records")
        .groupBy(*RECORD_KEYS, F.expr("unhex(sha2(fields, 256)) AS version"))
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
        )
        .groupBy(*RECORD_KEYS)
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS versions"),
            F.expr("min(first_seq) AS first_seq"),
            F.expr("max(last_seq) AS last_seq"),
        )
        .filter("copies > 1")
    )
    if gate:
        require_no_violations(
            violations, "record ids must be unique within their table"
        )
    return violations


def sheet_foreign_key_violations(
    spark: SparkSession, source_dir: str, *, gate: bool = False
) -> DataFrame:
    """Find scalar and list references to missing records. With ``gate``, raise if there are any."""
    records = read_source(spark, source_dir, "sheet_records")
    references = _extract_references(
        records, table_definitions(spark, source_dir), REFERENCE_FAMILIES
    ).drop("seq")
    violations = find_dangling_references(
        references, select_reference_targets(records), TARGET_KEYS
    )
    if gate:
        require_no_violations(violations, "references must point to existing records")
    return violations


def sheet_cascade_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every record whose scalar references lead, directly or transitively, to a missing record.

    The latest records are written to ``checked_records``, in the partitions ``status=set_aside`` and
    ``status=remaining``; the latter has no dangling scalar references. Returns the quarantined records, with
    the hop count as ``round``. The traversal uses only keys, not cell data.
    """
    verify_sources(spark, source_dir, "sheet_records", "api_objects")
    records = read_source(spark, source_dir, "sheet_records")
    latest_keys = records.groupBy(*RECORD_KEYS).agg(F.expr("max(seq) AS seq"))
    # Use each record's latest seq as a surrogate key: it is smaller than (doc_id, table_id, record_id).
    targets = latest_keys.selectExpr(
        "struct(doc_id, table_id AS ref_table, record_id AS target_id) AS key",
        "seq AS target",
    )
    edges = (
        _extract_references(records, table_definitions(spark, source_dir), ["Ref:"])
        .join(latest_keys, "seq", "left_semi")
        .join(targets, F.struct(*TARGET_KEYS) == F.col("key"), "left")
        .selectExpr("seq AS node", "target", "target IS NULL AS broken")
    )
    distances = distance_to_broken_link(edges).selectExpr(
        "node AS seq", "distance AS round"
    )
    checked_records = (
        records.join(latest_keys, "seq", "left_semi")
        .join(distances, "seq", "left")
        .withColumn("status", F.expr("if(round IS NULL, 'remaining', 'set_aside')"))
    )
    table = Warehouse(spark, output_dir).table(
        "checked_records", checked_records.schema, ["status"]
    )
    table.write(checked_records)
    return table.read().filter("status = 'set_aside'").select(*RECORD_KEYS, "round")


def _extract_references(
    records: DataFrame, definitions: DataFrame, families: Sequence[str]
) -> DataFrame:
    """Return one row per reference, with the source record and column, ``target_id`` and ``ref_table``."""
    values = F.when(F.col("family") == "Ref:", F.array("cell")).otherwise(
        list_items(F.col("cell"))
    )
    target_ids = F.array_compact(F.transform(values, read_reference))
    return declared_cells(records, definitions, families).select(
        *TABLE,
        "column_id",
        "record_id",
        F.explode(target_ids).alias("target_id"),
        "ref_table",
        "seq"
    )
