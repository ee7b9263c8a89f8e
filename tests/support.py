"""Helpers for building small sources and comparing results."""

import itertools
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake import files
from civiclake.sinks.tables import Table
from civiclake.sources.schemas import SCHEMAS

_JSON_COLUMNS = ("body", "fields", "metadata")


class Landing:
    """A landing folder in which every source starts empty. Each ``add`` lands one more file."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._files = 0
        self._seq = 0
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, source: str, rows: Iterable[Mapping], **shared) -> None:
        """Land rows. Columns left out are null, ``seq`` counts up, and JSON may be given as Python values."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[source]))
        complete = []
        for row in rows:
            self._seq += 1
            row = {**shared, **row}
            assert set(row) <= set(schema.names), f"unknown columns in {row}"
            for name in _JSON_COLUMNS:
                if (
                    isinstance(row.get(name), dict | list)
                    and schema.field(name).type == pa.string()
                ):
                    row[name] = json.dumps(row[name])
            complete.append({"seq": self._seq, "response_id": self._seq, **row})
        self._files += 1
        pq.write_table(
            pa.Table.from_pylist(complete, schema),
            f"{self.path}/{source}.parquet/{self._files:05}.parquet",
        )

    def add_objects(self, kind: str, bodies: Iterable, **shared) -> None:
        self.add(
            "api_objects", [{"body": body} for body in bodies], kind=kind, **shared
        )

    def add_records(
        self, doc_id: str, table_id: str, records: Iterable[tuple[int, object]]
    ) -> None:
        rows = [
            {"record_id": record_id, "fields": fields} for record_id, fields in records
        ]
        self.add("sheet_records", rows, doc_id=doc_id, table_id=table_id)

    def declare_columns(
        self, doc_id: str, table_id: str, types: Mapping[str, str]
    ) -> None:
        columns = [
            {"id": name, "fields": {"type": source_type}}
            for name, source_type in types.items()
        ]
        self.add_objects(
            "sheet_columns", [{"columns": columns}], parent=doc_id, table_id=table_id
        )


class Stopped(Exception):
    """Stands for the process being killed."""


@contextmanager
def stop_after(changes: int) -> Iterator[list[str]]:
    """Let that many writes and moves succeed and fail all later ones. Yields the list of those refused."""
    allowance = itertools.count()
    refused: list[str] = []

    def guarded(change: Callable) -> Callable:
        def guard(*arguments):
            if next(allowance) >= changes:
                refused.append(change.__name__)
                raise Stopped
            return change(*arguments)

        return guard

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_save", guarded(Table._save))
        patch.setattr(files, "move", guarded(files.move))
        try:
            yield refused
        except (Stopped, StreamingQueryException):
            if not refused:
                raise


def get_shuffle_exchanges(frame: DataFrame) -> list[JavaObject]:
    """The shuffles in the physical plan. Of a frame that ran, the final plan counts."""

    def walk(node: JavaObject) -> Iterator[JavaObject]:
        name = node.nodeName()
        if name == "Exchange":
            yield node
        elif name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name == "InMemoryTableScan":
            yield from walk(node.relation().cachedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return list(walk(frame._jdf.queryExecution().executedPlan()))


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[dict[int, list[str]]]:
    """Yields the columns of each shuffle, by its id, behind all that is written or checkpointed within the block."""
    shuffles: dict[int, list[str]] = {}

    def recorded(action: Callable, position: int) -> Callable:
        def record(*arguments):
            result = action(*arguments)
            shuffles.update(
                {
                    node.id(): list(node.schema().fieldNames())
                    for node in get_shuffle_exchanges(arguments[position])
                }
            )
            return result

        return record

    frame_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_save", recorded(Table._save, 1))
        patch.setattr(frame_class, "checkpoint", recorded(frame_class.checkpoint, 0))
        yield shuffles


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the sources as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(statement))


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The rows as plain tuples in a fixed order, nulls first."""
    return _sort_rows(
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    )


def assert_same_rows(found: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """The same rows in any order, allowing for rounding in sums of floats."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    for mine, other in zip(found, expected, strict=False):
        assert len(mine) == len(other) and all(
            map(_same_value, mine, other)
        ), f"{mine} != {other}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches_sql(frame: DataFrame, statement: str, source_dir: str) -> None:
    expected = run_sql(statement, source_dir)
    assert frame.columns == expected.column_names
    assert_same_rows(
        collect_sorted_rows(frame),
        zip(*[column.to_pylist() for column in expected.columns], strict=True),
    )


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-10)
    return type(left) is type(right) and left == right


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def rank(value: object) -> tuple:
        if isinstance(value, list | tuple):
            return (1, [rank(item) for item in value])
        return (0,) if value is None else (1, value)

    return sorted(rows, key=rank)
