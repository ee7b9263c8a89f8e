"""Dump a spreadsheet document to typed tables, deriving their schemas from its metadata at run time.

Each document is written under ``sheets/<document>``. Its tables go in ``tables``, alongside the reports
``dropped_columns``, ``violations`` and, once a table listing has been unreadable, ``failures``.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import quoted
from civiclake.operators.bounded import create_empty_df, create_literal_df
from civiclake.operators.columns import conform_to_schema, union_all
from civiclake.operators.quality import (
    find_dangling_references,
    find_duplicate_keys,
    require_no_violations,
)
from civiclake.plans.sheets import documents
from civiclake.plans.sheets.integrity import select_reference_targets
from civiclake.plans.sheets.metadata import constraint_name
from civiclake.plans.sheets.tables import (
    OutputTable,
    read_declared_columns,
    describe_sheets,
    read_table_ids,
)
from civiclake.session import case_sensitive_session, run_concurrently
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, verify_sources

_DROPPED_SCHEMA = "table_name string, column_id string, source_type string"
_NO_LISTING_MESSAGE = "the latest table listing is missing or unreadable"


@dataclass(frozen=True)
class DumpResult:
    """The written tables, keyed by name, and the stored report of their key violations."""

    tables: dict[str, DataFrame]
    violations: DataFrame

    def summary(self) -> DataFrame:
        """Return each table's column names and its counts of rows, duplicate ids and dangling references."""
        table_columns = [(name, sorted(df.columns)) for name, df in self.tables.items()]
        return (
            union_all(
                [
                    create_literal_df(
                        self.violations.sparkSession,
                        table_columns,
                        "table_name string, column_names array<string>",
                    ),
                    self.violations.selectExpr(
                        "table_name", "phase", "occurrences", "false AS stored"
                    ),
                    *[
                        df.select(
                            F.lit(name).alias("table_name"), F.expr("true AS stored")
                        )
                        for name, df in self.tables.items()
                    ],
                ]
            )
            .groupBy("table_name")
            .agg(
                F.expr("max(column_names) AS column_names"),
                F.expr("count_if(stored) AS row_count"),
                F.expr("count_if(phase = 1) AS repeated_ids"),
                F.expr(
                    "coalesce(sum(occurrences) FILTER (WHERE phase = 2), 0) AS dangling_refs"
                ),
            )
        )


def dump_document(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    document: str,
    prefix: str | None = None,
    tables: Sequence[str] | None = None,
    explode: Sequence[str] = (),
    gate: bool = False,
    include_metadata: bool = False,
) -> DumpResult:
    """Write a document's ``tables`` (by default, all listed tables), then validate their primary and foreign keys.

    Each dumped ``Table.column`` in ``explode`` is also written as a link table. A full dump archives previously
    written tables that no longer exist; if the table listing is missing or unreadable, it reports a failure
    and leaves all tables unchanged. Key violations are reported. With ``gate``, a listing failure or any
    violation also fails the job, and primary keys are checked before foreign keys.
    """
    verify_sources(spark, source_dir, "sheet_records", "api_objects")
    listed_ids, columns_by_table = run_concurrently(
        spark,
        [
            lambda: (
                read_table_ids(spark, source_dir, document, include_metadata)
                if tables is None
                else None
            ),
            lambda: read_declared_columns(spark, source_dir, document),
        ],
    )
    table_ids = list(dict.fromkeys(tables or listed_ids or ()))
    sheets = describe_sheets(spark, prefix or document, table_ids, columns_by_table)
    selected_sheets = [sheets[table_id] for table_id in table_ids]
    explode_specs = [spec.rpartition(".") for spec in dict.fromkeys(explode)]
    link_tables = [
        sheets[table_id].link_table(column_id)
        for table_id, _, column_id in explode_specs
        if table_id in sheets
    ]
    outputs = [
        *(sheet.typed_table() for sheet in selected_sheets),
        *filter(None, link_tables),
    ]
    if duplicate_names := [
        name
        for name, count in Counter(table.name for table in outputs).items()
        if count > 1
    ]:
        raise ValueError(
            f"several tables of document {document} would be stored as {', '.join(duplicate_names)}"
        )

    if any(sheet.has_case_twins() for sheet in selected_sheets):
        spark = case_sensitive_session(spark)
    records = read_source(spark, source_dir, "sheet_records").filter(
        F.col("doc_id") == document
    )
    document_section = Warehouse(spark, output_dir).section("sheets").section(document)
    if tables is None and (
        listed_ids is None or document_section.table("failures").exists()
    ):
        failures = [(document, _NO_LISTING_MESSAGE)] if listed_ids is None else []
        failure_report = document_section.report(
            "failures",
            create_literal_df(spark, failures, "doc_id string, reason string"),
        )
        if gate:
            require_no_violations(failure_report, "a document must list its tables")
        if failures:
            return DumpResult({}, _find_key_violations([], {}, records))

    tables_section = document_section.section("tables")
    dropped_columns = [
        (sheet.name, column.column_id, column.source_type)
        for sheet in selected_sheets
        for column in sheet.dropped_columns()
    ]

    def write_table(table: OutputTable) -> DataFrame:
        return tables_section.publish(table.name, table.build(records))

    *written_dfs, _ = run_concurrently(
        spark,
        [
            *[partial(write_table, table) for table in outputs],
            partial(
                document_section.report,
                "dropped_columns",
                create_literal_df(spark, dropped_columns, _DROPPED_SCHEMA).coalesce(1),
            ),
        ],
    )
    written_tables = {
        table.name: df for table, df in zip(outputs, written_dfs, strict=True)
    }
    if listed_ids is not None:
        for name in set(tables_section.names()) - set(written_tables):
            document_section.archive(tables_section.path(name))

    violations = document_section.report(
        "violations", _find_key_violations(outputs, written_tables, records)
    )
    if gate:
        require_no_violations(
            violations.filter("phase = 1"),
            "record ids must be unique within their table",
        )
        require_no_violations(
            violations.filter("phase = 2"), "references must point to existing records"
        )
    return DumpResult(written_tables, violations)


def sheet_dump_document(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    document: str = documents.ECO_CITIZENSHIP,
    prefix: str | None = None,
    explode: Sequence[str] | None = None,
    gate: bool = False,
    include_metadata: bool = False,
) -> DataFrame:
    """Refresh a whole document as typed tables and link tables, and summarise each table written.

    With ``include_metadata``, the spreadsheet's internal metadata tables are dumped too.
    """
    explode = (
        documents.EXPLODED_COLUMNS.get(document, ()) if explode is None else explode
    )
    dump = dump_document(
        spark,
        source_dir,
        output_dir,
        document,
        prefix,
        None,
        explode,
        gate,
        include_metadata,
    )
    return dump.summary()


def sheet_dump_selected(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    document: str = documents.REVENUE,
    prefix: str | None = None,
    tables: Sequence[str] | None = None,
    gate: bool = False,
) -> DataFrame:
    """Refresh the selected tables of a document, leaving the others unchanged, and return the last one."""
    tables = tables or documents.SELECTED_TABLES.get(document)
    if not tables:
        raise ValueError(f"name the tables of document {document} to dump")
    *_, last_table = dump_document(
        spark, source_dir, output_dir, document, prefix, tables, gate=gate
    ).tables.values()
    required_schema = documents.REQUIRED_SCHEMAS.get((document, tables[-1]))
    return (
        conform_to_schema(last_table, required_schema)
        if required_schema
        else last_table
    )


def _find_key_violations(
    outputs: list[OutputTable], written_tables: dict[str, DataFrame], records: DataFrame
) -> DataFrame:
    """Validate the written tables, checking all primary keys in one aggregation and all foreign keys in one join.

    Foreign keys are checked against the landed records, so they may reference tables that were not dumped.
    """

    def select_key_values(
        table: OutputTable, column: str, ref_table: str | None = None
    ) -> DataFrame:
        labels = [F.lit(label) for label in (table.name, column, ref_table)]
        return (
            written_tables[table.name]
            .select(*labels, quoted(column))
            .toDF(*empty_df.columns)
        )

    empty_df = create_empty_df(
        records.sparkSession,
        "table_name string, column_id string, ref_table string, value bigint",
    )
    primary_keys = [
        select_key_values(table, table.primary_key)
        for table in outputs
        if table.primary_key
    ]
    foreign_keys = [
        select_key_values(table, *reference)
        for table in outputs
        for reference in table.references.items()
    ]
    targets = select_reference_targets(records).withColumnRenamed("target_id", "value")
    duplicate_keys = find_duplicate_keys(
        union_all([empty_df, *primary_keys]), empty_df.columns
    )
    dangling_refs = find_dangling_references(
        union_all([empty_df, *foreign_keys]).filter("value != 0"),
        targets,
        ["ref_table", "value"],
    )
    name = constraint_name(
        F.expr("if(phase = 1, 'pk', 'fk')"), F.col("table_name"), F.col("column_id")
    )
    return union_all(
        [
            duplicate_keys.withColumn("phase", F.lit(1)),
            dangling_refs.withColumn("phase", F.lit(2)),
        ]
    ).withColumn("constraint_name", name)
