"""Derive a dump's output table definitions from document metadata, without reading any records."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from civiclake.functions import variants
from civiclake.operators.bounded import collect_metadata, create_literal_df
from civiclake.operators.skew import spread
from civiclake.plans.sheets.cell_types import (
    CELL_TYPES,
    LIST_FAMILIES,
    is_linked,
    list_items,
    parse_cells,
)
from civiclake.plans.sheets.metadata import (
    table_definitions,
    table_listings,
    table_name,
)


@dataclass(frozen=True)
class OutputTable:
    """An output table definition. ``build`` transforms the document's records into the table's rows.

    ``references`` maps each foreign key column to the id of the referenced table.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    primary_key: str | None = None
    references: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Sheet:
    """A source table in the document: its id, output name and declared columns."""

    table_id: str
    name: str
    columns: Sequence[Row]

    def kept_columns(self) -> list[Row]:
        """Return the columns with a supported type, keeping the first per name. ``id`` is reserved for the record id."""
        columns_by_id: dict[str, Row] = {}
        for column in self.columns:
            if (
                column.column_id
                and column.family in CELL_TYPES
                and column.column_id != "id"
            ):
                columns_by_id.setdefault(column.column_id, column)
        return list(columns_by_id.values())

    def has_case_twins(self) -> bool:
        """Return whether any column names differ only by case, such as ``Nom`` and ``nom``."""
        names = ["id", *(column.column_id for column in self.kept_columns())]
        return len({name.lower() for name in names}) < len(names)

    def dropped_columns(self) -> list[Row]:
        retained_columns = set(self.kept_columns())
        return [column for column in self.columns if column not in retained_columns]

    def typed_table(self) -> OutputTable:
        """Define a table with one row per landed record, containing its ``id`` and typed cells."""
        columns = self.kept_columns()
        families = {column.column_id: column.family for column in columns}
        references = {
            column.column_id: column.ref_table
            for column in columns
            if column.family == "Ref:"
        }

        def build(records: DataFrame) -> DataFrame:
            return parse_cells(self._own(records), families, F.expr("record_id AS id"))

        return OutputTable(self.name, build, "id", references)

    def link_table(self, column_id: str) -> OutputTable | None:
        """Define a link table with one row per item of a list column, or return None if the column is missing.

        ``source`` always refers to an existing record, so it needs no foreign key check.
        """
        column = next(
            (column for column in self.columns if column.column_id == column_id), None
        )
        if column is None:
            return None
        if column.family not in LIST_FAMILIES:
            raise ValueError(
                f"{self.table_id}.{column_id} is not a list column and cannot be exploded"
            )
        target_column = f"target_{column_id}"
        item_type = CELL_TYPES[column.family]

        def build(records: DataFrame) -> DataFrame:
            return (
                spread(self._own(records), "seq")
                .withColumn(
                    "cells", variants.parse_members("fields", {column_id: "variant"})
                )
                .withColumn(
                    "item",
                    F.explode(
                        F.filter(list_items(F.col("cells")[column_id]), is_linked)
                    ),
                )
                .select(
                    F.expr("record_id AS source"),
                    item_type.read_value(F.col("item")).alias(target_column),
                )
            )

        references = (
            {} if column.ref_table is None else {target_column: column.ref_table}
        )
        return OutputTable(
            f"{self.name}_exploded_by_{column_id}", build, references=references
        )

    def _own(self, records: DataFrame) -> DataFrame:
        return records.filter(F.col("table_id") == self.table_id)


def read_table_ids(
    spark: SparkSession, source_dir: str, document: str, include_metadata: bool
) -> list[str] | None:
    """The table ids in the document's latest listing, or None if that is missing or unreadable."""
    listing = (
        table_listings(spark, source_dir, include_metadata)
        .filter(F.col("doc_id") == document)
        .first()
    )
    return listing and listing.table_ids


def read_declared_columns(
    spark: SparkSession, source_dir: str, document: str
) -> dict[str, list[Row] | None]:
    """Return the document's latest column definitions by table id, with None where they are unreadable."""
    definitions = table_definitions(spark, source_dir).filter(
        F.col("doc_id") == document
    )
    return dict(collect_metadata(definitions.select("table_id", "columns"), "tables"))


def describe_sheets(
    spark: SparkSession,
    prefix: str,
    table_ids: Sequence[str],
    columns_by_table: Mapping[str, list[Row] | None],
) -> dict[str, Sheet]:
    """Build a ``Sheet`` for each table id. Output names are computed in Spark so they match those in the queries."""
    ids_df = create_literal_df(
        spark, [(table_id,) for table_id in table_ids], "table_id string"
    )
    name_rows = collect_metadata(
        ids_df.select("table_id", table_name(F.lit(prefix))), "tables"
    )
    return {
        table_id: Sheet(table_id, name, columns_by_table.get(table_id) or [])
        for table_id, name in name_rows
    }
