"""Warehouse storage for web reports.

``report_rows`` holds the entries of all reports under one fixed schema, with their fields in a map.
Slices are upserted there in one pass over the affected report-day partitions. Each report's typed table,
``reports/report=<name>/date=<day>``, is a projection of ``report_rows`` and can always be rebuilt from it.
``report_members`` tracks the fields observed in each report and their type flags.
"""

import logging
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.errors import TooManyRowsError
from civiclake.functions.text import quoted
from civiclake.operators.bounded import (
    collect_metadata,
    create_empty_df,
    fetch_schemas,
    create_literal_df,
)
from civiclake.operators.columns import union_all
from civiclake.operators.skew import estimate_task_count
from civiclake.operators.trees import explode_leaves
from civiclake.plans.web import cells
from civiclake.plans.web.layout import (
    COMMON_COLUMNS,
    FieldPath,
    ReportColumn,
    infer_report_columns,
)
from civiclake.plans.web.responses import FAILED_STATES, SLICE_KEYS, flatten_entries
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Partitioning, Table, Warehouse

log = logging.getLogger(__name__)

_COMMON_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in COMMON_COLUMNS.items()
)
_ROWS_SCHEMA = f"{_COMMON_SCHEMA}, members map<string, variant>"
_FIELDS_SCHEMA = "report string, path array<string>, kinds int"
_REJECTED_SCHEMA = """
    response_id bigint, client string, site_id bigint, report string, date date, state string,
    message string, body string
"""

# Reports whose names differ only in stripped characters share a partition, which is harmless.
_BY_REPORT_DAY = Partitioning(
    "report_day",
    "string",
    "date || '_' || left(regexp_replace(coalesce(report, ''), '[^a-z0-9_]', ''), 64)",
)

# Observed type flags, keyed by report and then by field path.
FieldKinds = dict[str, dict[FieldPath, int]]


class ReportStore:
    """Loads responses into the report tables of a warehouse and reads them back."""

    def __init__(self, warehouse: Warehouse):
        by_day = Partitioning.by_day("date")
        keys = ("client", "site_id", "report", "date")
        self._spark = warehouse.spark
        self._rows = warehouse.keyed_table(
            "report_rows", _ROWS_SCHEMA, keys, _BY_REPORT_DAY
        )
        self._members = warehouse.table("report_members", _FIELDS_SCHEMA)
        self._tables = warehouse.table("reports", _COMMON_SCHEMA, ("report", "date"))
        self._rejected = warehouse.keyed_table(
            "rejected_responses", _REJECTED_SCHEMA, ["response_id"], by_day
        )

    def load(self, responses_df: DataFrame) -> None:
        """Replace stored slices from ``responses_df``, which must be checkpointed with one valid response per slice.

        New fields become columns that are null for older days. When a column's type is widened, all days
        of that report are rewritten. Field metadata is written last, so rerunning an interrupted load
        completes it. Reports that would exceed the column limit are skipped, and ``TooManyRowsError``
        is raised after all other reports are loaded.
        """
        old_fields, merged_fields, oversized_reports = self._member_kinds(responses_df)
        if oversized_reports:
            responses_df = responses_df.filter(~F.col("report").isin(oversized_reports))
        if merged_fields:
            self._write(responses_df, old_fields, merged_fields)
        if oversized_reports:
            raise TooManyRowsError(
                f"more members than a table can have columns in report {', '.join(oversized_reports)}"
            )

    def _member_kinds(
        self, responses_df: DataFrame
    ) -> tuple[FieldKinds, FieldKinds, list[str]]:
        """Return the incoming reports' stored fields, their merged fields, and the reports over the column limit."""
        stored_df = self._members.read().join(
            responses_df.select("report").distinct(), "report", "left_semi"
        )
        fields_df = union_all(
            [
                stored_df.withColumn("stored", F.col("kinds")),
                _extract_fields(_build_report_rows(responses_df)),
            ]
        )
        merged_df = fields_df.groupBy("report", "path").agg(
            F.bit_or("stored"), F.bit_or("kinds")
        )
        old_fields = {}
        merged_fields = {}
        oversized_reports = []
        for (report,), rows in fetch_schemas(merged_df, ["report"]):
            if rows is None:
                oversized_reports.append(report)
            else:
                old_fields[report] = {
                    tuple(path): flags for path, flags, _ in rows if flags is not None
                }
                merged_fields[report] = {tuple(path): flags for path, _, flags in rows}
        return old_fields, merged_fields, oversized_reports

    def _write(
        self, responses_df: DataFrame, old_fields: FieldKinds, merged_fields: FieldKinds
    ) -> None:
        # Shuffle before flattening, since responses are smaller than their rows. Range partitioning
        # colocates each day and report, and response_id lets a large group span several tasks.
        clustered_df = responses_df.repartitionByRange(
            estimate_task_count(responses_df), "date", "report", "response_id"
        )
        affected_partitions = self._rows.upsert(
            _build_report_rows(clustered_df), changed_keys=responses_df, clustered=True
        )
        refresh_df = self._rows.read(affected_partitions.__contains__)
        if widened_reports := [
            report
            for report in merged_fields
            if _has_type_change(old_fields[report], merged_fields[report])
        ]:
            unaffected_df = self._rows.read(
                lambda report_day: report_day not in affected_partitions
            )
            refresh_df = refresh_df.unionByName(
                unaffected_df.filter(F.col("report").isin(widened_reports))
            )

        # Batch reports with the same schema into a single write.
        reports_by_schema: dict[tuple[ReportColumn, ...], list[str]] = defaultdict(list)
        for report, flags_by_path in merged_fields.items():
            reports_by_schema[infer_report_columns(flags_by_path)].append(report)
        run_concurrently(
            self._spark,
            [
                partial(self._project, refresh_df, *group)
                for group in reports_by_schema.items()
            ],
        )

        field_updates = [
            (report, list(path), flags)
            for report, fields in merged_fields.items()
            for path, flags in fields.items() - old_fields[report].items()
        ]
        if field_updates:
            self._members.write(
                create_literal_df(self._spark, field_updates, _FIELDS_SCHEMA).coalesce(
                    1
                ),
                "append",
            )

    def set_aside(self, responses_df: DataFrame) -> None:
        """Quarantine error and invalid responses and log a warning. ``responses_df`` must be checkpointed."""
        failed_df = responses_df.filter(F.col("state").isin(*FAILED_STATES))
        rejected_df = failed_df.select(
            "response_id", *SLICE_KEYS, "state", "message", "body"
        )
        days = self._rejected.upsert(rejected_df, changed_keys=failed_df)
        if days:
            log.warning(
                "failed responses for %s to %s are in rejected_responses",
                min(days),
                max(days),
            )

    def rejected(self) -> DataFrame:
        """Read the quarantined responses."""
        return self._rejected.read()

    def read_all(self) -> DataFrame:
        """Read the common columns of all report tables in one scan."""
        return self._tables.read().fillna("", "report")

    def read(self, report: str) -> DataFrame:
        """Read one report's table with its full evolved schema."""
        fields_df = (
            self._members.read()
            .filter(F.col("report") == report)
            .groupBy("path")
            .agg(F.bit_or("kinds"))
        )
        flags_by_path = {
            tuple(path): flags
            for path, flags in collect_metadata(fields_df, "members of one report")
        }
        column_defs = [
            f"{quoted(column.name)} {column.data_type}"
            for column in infer_report_columns(flags_by_path)
        ]
        schema = ", ".join([_COMMON_SCHEMA, *column_defs])
        partition_dir = self._tables.partitions().get(report)
        rows_df = (
            Table(self._spark, partition_dir, schema).read()
            if partition_dir
            else create_empty_df(self._spark, schema)
        )
        return rows_df.drop("report")

    def slices(self) -> DataFrame:
        """Return the stored response ID, row count and top-level visits for each site, report and day."""
        return (
            self.read_all()
            .groupBy(*SLICE_KEYS)
            .agg(
                F.expr("max(response_id) AS response_id"),
                F.expr("count(*) AS row_count"),
                F.expr("sum(nb_visits) FILTER (WHERE entry_depth = 1) AS nb_visits"),
            )
        )

    def without_superseded(self, responses_df: DataFrame) -> DataFrame:
        """Filter out responses older than the one already stored for their slice."""
        self._rows.recover()
        if self._rows.is_new():
            return responses_df
        stored_ids_df = (
            self._rows.read_partitions_of(responses_df)
            .groupBy(*SLICE_KEYS)
            .agg(F.expr("max(response_id) AS stored_id"))
        )
        joined_df = responses_df.join(stored_ids_df, list(SLICE_KEYS), "left")
        return checkpoint(
            joined_df.filter("stored_id IS NULL OR response_id >= stored_id").drop(
                "stored_id"
            )
        )

    def _project(
        self, rows_df: DataFrame, columns: tuple[ReportColumn, ...], reports: list[str]
    ) -> None:
        typed_columns = [column.read(F.col("members")) for column in columns]
        projected_df = rows_df.filter(F.col("report").isin(reports)).select(
            *COMMON_COLUMNS, *typed_columns
        )
        # The rows are already partitioned by day and report, so no shuffle is needed.
        self._tables.replace_partitions(projected_df, rebalance=False)


def _build_report_rows(responses_df: DataFrame) -> DataFrame:
    """Flatten responses into rows with the common columns and a map of the remaining raw fields."""
    excluded_fields = (*cells.STRUCTURAL_FIELDS, "label", "nb_visits")
    return (
        flatten_entries(responses_df, members=None)
        .withColumnsRenamed({"path": "entry_path", "depth": "entry_depth"})
        .select(
            *COMMON_COLUMNS,
            F.map_filter("entry", lambda name, _: ~name.isin(*excluded_fields)).alias(
                "members"
            ),
        )
    )


def _extract_fields(rows_df: DataFrame) -> DataFrame:
    """Extract field paths and type flags. An empty path ensures reports with no extra fields are included."""
    leaves_df = explode_leaves(rows_df.select("report", "members"), "members")
    return leaves_df.select(
        "report", "path", cells.value_kind(F.col("value")).alias("kinds")
    ).unionByName(rows_df.selectExpr("report", "array() AS path", "0 AS kinds"))


def _has_type_change(
    old_fields: dict[FieldPath, int], merged_fields: dict[FieldPath, int]
) -> bool:
    new_types = {
        column.name: column.data_type for column in infer_report_columns(merged_fields)
    }
    return any(
        new_types[column.name] != column.data_type
        for column in infer_report_columns(old_fields)
    )
