"""Infer a report table's schema from the fields observed in its entries so far.

Column names and types are resolved once per field on the driver, not once per value on the executors.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions import variants
from civiclake.plans.web import cells

# Columns shared by all report tables.
COMMON_COLUMNS = {
    "client": "string",
    "site_id": "bigint",
    "response_id": "bigint",
    "entry_path": "string",
    "entry_depth": "int",
    "label": "string",
    "sub_type": "string",
    "nb_visits": "bigint",
    "report": "string",
    "date": "date",
}

# Give campaign fields readable names, and prefix names that are empty or collide with a common column.
_COLUMN_RENAMES = {
    field.lower(): column for field, column in cells.CAMPAIGN_COLUMNS.items()
} | {name: f"member_{name}" for name in ("", *COMMON_COLUMNS)}

# The sequence of keys from an entry to a possibly nested value.
FieldPath = tuple[str, ...]


@dataclass(frozen=True)
class ReportColumn:
    """A report column and its source fields. With multiple fields, the first non-null value is used.

    If ``from_combined`` is set, the matching part of the combined source/medium field takes precedence.
    """

    name: str
    data_type: str
    paths: tuple[FieldPath, ...]
    from_combined: bool = False

    def read(self, fields: Column) -> Column:
        """Extract this column's typed value from an entry's field map."""
        values = [
            variants.cast_to_schema(_get_leaf_value(fields, path), self.data_type)
            for path in self.paths
        ]
        value = F.coalesce(*values, F.lit(None).cast(self.data_type))
        if self.from_combined:
            source_medium = variants.as_text(fields[cells.SOURCE_AND_MEDIUM])
            value = F.nvl2(
                source_medium,
                cells.split_source_and_medium(source_medium)[self.name],
                value,
            )
        return value.alias(self.name)


def infer_report_columns(
    flags_by_path: Mapping[FieldPath, int],
) -> tuple[ReportColumn, ...]:
    """Infer the report-specific columns from each field's type flags and return them sorted by name."""
    combined_path = (cells.SOURCE_AND_MEDIUM,)
    split_columns = (
        ("campaign_source", "campaign_medium") if combined_path in flags_by_path else ()
    )
    paths_by_column: dict[str, list[FieldPath]] = defaultdict(
        list, {name: [] for name in split_columns}
    )
    for path in sorted(flags_by_path.keys() - {combined_path, ()}):
        name = ".".join(path).lower()
        paths_by_column[_COLUMN_RENAMES.get(name, name)].append(path)

    def build_column(name: str, paths: list[FieldPath]) -> ReportColumn:
        type_flags = reduce(
            or_,
            [flags_by_path[path] for path in paths],
            cells.TEXT if name in split_columns else 0,
        )
        return ReportColumn(
            name, cells.stored_type(type_flags), tuple(paths), name in split_columns
        )

    return tuple(
        build_column(name, paths) for name, paths in sorted(paths_by_column.items())
    )


def _get_leaf_value(fields: Column, path: FieldPath) -> Column:
    """Return the value at ``path``, or null if it is an object, since nested fields get their own columns."""
    value = fields[path[0]]
    for name in path[1:]:
        value = variants.cast_to_schema(value, variants.OBJECT)[name]
    return F.when(~variants.is_object(value), value)
