"""Sequential loads into one table, reporting the outcome and table counts after each load."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from civiclake.errors import TableExistsError
from civiclake.operators.bounded import create_literal_df
from civiclake.sinks.tables import Table

_OUTCOME_SCHEMA = "load_number int, mode string, outcome string, row_count bigint, tenant_count bigint"


def run_loads(table: Table, loads: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Write each ``(mode, df)`` in order and return its outcome with the table's resulting row and tenant counts.

    A ``fail`` mode load into an existing table is a no-op reported as ``refused``. Any other
    failure aborts the remaining loads.
    """
    outcomes = []
    for load_number, (mode, df) in enumerate(loads, start=1):
        try:
            table.write(df, mode)
            outcome = "written"
        except TableExistsError:
            outcome = "refused"
        row_count, tenant_count = (
            table.read().selectExpr("count(*)", "count(DISTINCT client)").first()
        )
        outcomes.append((load_number, mode, outcome, row_count, tenant_count))
    return create_literal_df(table.spark, outcomes, _OUTCOME_SCHEMA)
