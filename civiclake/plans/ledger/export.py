"""Export the ledger as monthly CSV files and flag the exported invoices."""

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults, files
from civiclake.operators.bounded import collect_metadata, create_literal_df
from civiclake.plans.ledger.entries import (
    entries,
    ledger_rows,
    read_invoice_lines,
    with_export_eligibility,
)
from civiclake.scratch import checkpoint, scratch_folder
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Partitioning, Warehouse
from civiclake.sources.landing import read_source, verify_sources

# Output columns, mapped to the CSV headers that the accountant's import expects.
CSV_HEADERS = {
    "journal": "Journal",
    "date": "Date",
    "n_piece": "N piece",
    "code": "Code",
    "libelle_compte": "Libelle Compte",
    "libelle": "Libelle",
    "debit": "Debit",
    "credit": "Credit",
}
FILE_NAME = "{run_date}_for_{year_month}_output_invoices.csv"
ROWS_PER_PART = 250_000

# Use RFC 4180 quoting. By default Spark would escape with backslashes and trim the values.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 0,
}
_LEDGER_SCHEMA = """
    invoice_id bigint, year_month string, journal string, date string, n_piece string, code string,
    libelle_compte string, libelle string, debit double, credit double, run_date date
"""


def ledger_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Export pending sales documents, flag them as exported, and return the exported rows.

    One file per non-empty month is written to ``ledger_files``. Only then are the invoices appended to
    ``exported_invoices`` and written with their flag to ``invoices``. Later runs skip the ids in
    ``exported_invoices``, even before the flag syncs back from the accounting system. Invoices without
    a partner or a valid date are reported in ``unexportable_invoices``.
    """
    verify_sources(spark, source_dir, "invoices", "invoice_lines")
    warehouse = Warehouse(spark, output_dir)
    invoices = read_source(spark, source_dir, "invoices")
    exported_table = warehouse.table("exported_invoices", "id bigint")
    ledger_table = warehouse.keyed_table(
        "ledger",
        _LEDGER_SCHEMA,
        ["run_date", "invoice_id"],
        Partitioning.by_day("run_date"),
    )

    checked_invoices = with_export_eligibility(
        mark_exported(invoices, exported_table.read())
    )
    new_rows = checkpoint(
        ledger_rows(checked_invoices, read_invoice_lines(spark, source_dir))
    )

    def write_files() -> None:
        updates = new_rows.withColumn("run_date", F.lit(run_date))
        if ledger_table.upsert(updates, changed_keys=updates, clustered=True):
            months = [
                row[0]
                for row in collect_metadata(
                    new_rows.select("year_month").distinct(), "months"
                )
            ]
            # A rerun on the same day reuses the file names, so include the rows exported earlier that day.
            run_date_rows = ledger_table.read(lambda day: day == run_date).filter(
                F.col("year_month").isin(months)
            )
            _write_monthly_files(warehouse, run_date_rows, run_date, rows_per_part)

    unexportable = checked_invoices.filter(
        "obstacle IN ('no_partner', 'bad_date')"
    ).drop("issued_on")
    run_concurrently(
        spark,
        [write_files, lambda: warehouse.report("unexportable_invoices", unexportable)],
    )
    exported_table.write(new_rows.selectExpr("invoice_id AS id").distinct(), "append")
    warehouse.publish("invoices", mark_exported(invoices, exported_table.read()))
    return new_rows.drop("invoice_id")


def invoice_mark_exported(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``invoices``, flagging only those that produce ledger rows, and return each invoice's outcome.

    For invoices that are not exported, the outcome is the skip reason.
    """
    verify_sources(spark, source_dir, "invoices", "invoice_lines")
    invoices = read_source(spark, source_dir, "invoices")
    checked_invoices = with_export_eligibility(invoices)
    row_counts = (
        entries(
            checked_invoices.filter("obstacle IS NULL"),
            read_invoice_lines(spark, source_dir),
        )
        .groupBy("id")
        .count()
    )
    outcomes = checkpoint(
        checked_invoices.join(row_counts, "id", "left").withColumns(
            {
                "outcome": F.expr(
                    "coalesce(obstacle, if(count > 0, 'exported', 'no_lines'))"
                ),
                "ledger_rows": F.expr("coalesce(count, 0)"),
                "is_csv_generated": F.expr("if(count > 0, true, is_csv_generated)"),
            }
        )
    )
    Warehouse(spark, output_dir).publish("invoices", outcomes.select(*invoices.columns))
    return outcomes.select("id", "outcome", "ledger_rows", "is_csv_generated")


def mark_exported(invoices: DataFrame, exported_ids: DataFrame) -> DataFrame:
    """Set ``is_csv_generated`` on the invoices in ``exported_ids``, which must not contain duplicates."""
    return (
        invoices.join(exported_ids.selectExpr("id", "true AS exported"), "id", "left")
        .withColumn("is_csv_generated", F.coalesce("exported", "is_csv_generated"))
        .drop("exported")
    )


def _write_monthly_files(
    warehouse: Warehouse, ledger_df: DataFrame, run_date: date, rows_per_part: int
) -> None:
    """Write one CSV file per month, moving it to its final path only once it is complete.

    Tasks sort and write part files of about ``rows_per_part`` rows, without splitting an invoice across
    parts. The part files are then concatenated as bytes. The header is the first row of the first part.
    """
    spark = warehouse.spark
    output_section = warehouse.section("ledger_files")
    row_counts = collect_metadata(ledger_df.groupBy("year_month").count(), "months")
    part_counts = {
        month: math.ceil(row_count / rows_per_part) for month, row_count in row_counts
    }
    num_parts = F.map_from_arrays(
        F.lit(list(part_counts)), F.lit(list(part_counts.values()))
    )[F.col("year_month")]
    # Very large or small doubles would be written in scientific notation, which the import cannot parse.
    amounts = {
        side: F.expr(f"format_number({side}, '0.0##############')")
        for side in ("debit", "credit")
    }
    data_rows = ledger_df.withColumns(
        {"part": F.pmod(F.hash("invoice_id"), num_parts), **amounts}
    )
    header_rows = create_literal_df(
        spark,
        [(month, 0, True, *CSV_HEADERS.values()) for month in part_counts],
        ", ".join(
            [
                "year_month string, part int, is_header boolean",
                *(f"{name} string" for name in CSV_HEADERS),
            ]
        ),
    )
    partitioned_rows = (
        data_rows.unionByName(header_rows, allowMissingColumns=True)
        .repartition(sum(part_counts.values()), "year_month", "part")
        .sortWithinPartitions(
            "year_month",
            "part",
            F.desc("is_header"),
            "date",
            "invoice_id",
            *CSV_HEADERS,
        )
        .select("year_month", "part", *CSV_HEADERS)
    )

    def publish_month(staging_dir: str, month: str) -> None:
        part_dirs = [
            f"{staging_dir}/year_month={month}/{name}"
            for name in files.list_names(spark, f"{staging_dir}/year_month={month}")
        ]
        part_paths = [
            f"{part_dir}/{name}"
            for part_dir in part_dirs
            for name in files.list_names(spark, part_dir)
        ]
        merged_path = files.concat_text_files(
            spark, part_paths, f"{staging_dir}/joined-{month}"
        )
        target_path = output_section.path(
            FILE_NAME.format(run_date=run_date, year_month=month)
        )
        if files.exists(spark, target_path):
            warehouse.archive(target_path)
        files.move(spark, merged_path, target_path)

    with scratch_folder(spark, output_section.path("_staging")) as staging_dir:
        partitioned_rows.write.options(**_CSV_OPTIONS).partitionBy(
            "year_month", "part"
        ).csv(staging_dir, mode="append")
        run_concurrently(
            spark, [partial(publish_month, staging_dir, month) for month in part_counts]
        )
