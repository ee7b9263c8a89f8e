"""Spreadsheet column types and their cell parsers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions import variants
from civiclake.functions.dates import from_epoch_seconds
from civiclake.operators.skew import spread


def list_items(cell: Column) -> Column:
    """Return the items of a list cell. Lists are encoded as ``["L", item, ...]``, so the first element is dropped."""
    return F.filter(
        variants.cast_to_schema(cell, variants.ARRAY), lambda _, index: index > 0
    )


def is_linked(item: Column) -> Column:
    """Return a predicate that filters out empty list items: null, ``0`` and ``"0"``."""
    return variants.as_text(item) != "0"


def read_reference(cell: Column) -> Column:
    """Parse the referenced record id, mapping 0 (no reference) to null."""
    return F.nullifzero(variants.as_whole_number(cell))


def read_timestamp(cell: Column) -> Column:
    """Parse epoch seconds as a timestamp. The time zone in the column type only affects display in the sheet."""
    return from_epoch_seconds(variants.as_number(cell, "decimal(18,6)"))


@dataclass(frozen=True)
class CellType:
    """A spreadsheet column type: its target SQL type and the parser for a cell or, for lists, each item."""

    target_type: str
    read_value: Callable[[Column], Column]
    parsed_as: str = "variant"

    @property
    def is_list(self) -> bool:
        return self.target_type.startswith("array")

    def read(self, cell: Column) -> Column:
        """Convert a cell to the target type, returning null if it is missing or cannot be converted."""
        if self.is_list:
            return F.transform(list_items(cell), lambda item: self.read_value(item))
        return self.read_value(cell)


# Text columns accept any value, so they are parsed directly as strings.
_TEXT = CellType("string", lambda text: text, parsed_as="string")

# Keyed by type family: the type name up to and including its colon. Columns of other types are dropped.
CELL_TYPES = {
    "Text": _TEXT,
    "Choice": _TEXT,
    "Any": _TEXT,
    "Numeric": CellType("double", variants.as_number),
    "Int": CellType("bigint", variants.as_integer),
    "Bool": CellType("boolean", variants.as_boolean),
    "Date": CellType("date", lambda cell: read_timestamp(cell).cast("date")),
    "DateTime:": CellType("timestamp", read_timestamp),
    "Ref:": CellType("bigint", read_reference),
    "ChoiceList": CellType("array<string>", variants.as_text),
    "RefList:": CellType("array<bigint>", variants.as_whole_number),
}
LIST_FAMILIES = tuple(
    family for family, cell_type in CELL_TYPES.items() if cell_type.is_list
)
REFERENCE_FAMILIES = ("Ref:", "RefList:")


def parse_cells(
    records: DataFrame, families: Mapping[str, str], id_column: Column | str
) -> DataFrame:
    """Parse landed records into ``id_column`` plus one typed column per entry in ``families``.

    Records whose ``fields`` value is not a JSON object are kept, with nulls in the typed columns.
    """
    if not families:
        return records.select(id_column)
    cell_types = {name: CELL_TYPES[family] for name, family in families.items()}
    parsed = variants.parse_members(
        "fields", {name: cell_type.parsed_as for name, cell_type in cell_types.items()}
    )
    cells = F.col("cells")
    typed_columns = [
        cell_type.read(cells[name]).alias(name)
        for name, cell_type in cell_types.items()
    ]
    return (
        spread(records, "seq")
        .withColumn("cells", parsed)
        .select(id_column, *typed_columns)
    )
