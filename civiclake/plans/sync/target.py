"""Upsert rows into a spreadsheet table while preserving user-entered notes.

A sync reads the table's latest landed records, merges the incoming rows, enqueues the changed rows for
the spreadsheet client, and saves the result under ``sync/<table>``. Until the spreadsheet is
ingested again, that saved result is the baseline for the next run's change detection.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions.dates import timestamp_literal
from civiclake.functions.text import null_to_empty, strip
from civiclake.operators.keyed import pair_latest_records
from civiclake.plans.sheets.cell_types import parse_cells
from civiclake.sinks.outbox import batch_rows
from civiclake.sinks.tables import Table, Warehouse

HANDOVER_SCHEMA = "queued_at timestamp_ntz, records bigint, payload string"


@dataclass(frozen=True)
class SyncTarget:
    """A spreadsheet table to sync. ``cells`` maps each column managed by the job to its type family.

    Columns in ``stripped`` are trimmed on read, with nulls replaced by empty strings. If ``needs_key`` is set,
    landed records with a null key cannot be identified and are dropped; otherwise null is a valid key value.
    """

    table_id: str
    keys: Sequence[str]
    cells: Mapping[str, str]
    stripped: Sequence[str] = ()
    needs_key: bool = False
    doc_id: str = defaults.SYNC_DOCUMENT

    @property
    def columns(self) -> list[str]:
        return [*self.cells, "notes"]

    def landed(self, sheet_records: DataFrame, *extra_cols: str) -> DataFrame:
        """Parse the table's landed records into typed columns: ``seq``, the keys and ``extra_cols``."""
        table_records = sheet_records.filter(
            (F.col("doc_id") == self.doc_id) & (F.col("table_id") == self.table_id)
        )
        type_families = {
            name: self.cells.get(name, "Text") for name in (*self.keys, *extra_cols)
        }
        trimmed_cols = {
            name: null_to_empty(strip(name))
            for name in self.stripped
            if name in type_families
        }
        parsed = parse_cells(table_records, type_families, "seq").withColumns(
            trimmed_cols
        )
        return parsed.dropna(subset=list(self.keys)) if self.needs_key else parsed

    def stored(self, sheet_records: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Union the landed records with the last sync's rows, adding ``precedence`` for deduplication by key.

        A synced row retains the ``seq`` of the record it was merged with and takes precedence over it.
        A record landed later, which may have new notes, takes precedence over the synced row.
        """
        landed = self.landed(sheet_records, *self.columns)
        synced = self._table(warehouse, landed).read().select(*landed.columns)
        return landed.selectExpr(
            "*", "struct(seq, 0 AS synced) AS precedence"
        ).unionByName(synced.selectExpr("*", "struct(seq, 1 AS synced) AS precedence"))

    def merge(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Upsert ``incoming`` into ``stored``, returning one row per key and preserving the stored notes.

        Incoming rows are deduplicated by highest ``seq``. The ``stored`` and ``incoming`` structs hold
        each side's row, and ``changed`` flags the rows that must be sent to the spreadsheet.
        """
        value_cols = [name for name in self.cells if name not in self.keys]
        is_unchanged = " AND ".join(
            f"stored.{name} <=> incoming.{name}" for name in value_cols
        )
        return pair_latest_records(
            stored,
            incoming.withColumnRenamed("seq", "precedence"),
            self.keys,
            "precedence",
        ).selectExpr(
            *self.keys,
            *[
                f"if(incoming IS NULL, stored.{name}, incoming.{name}) AS {name}"
                for name in value_cols
            ],
            "stored.notes",
            "stored.seq",
            f"incoming IS NOT NULL AND (stored IS NULL OR NOT ({is_unchanged})) AS changed",
            "stored",
            "incoming",
        )

    def hand_over(
        self, warehouse: Warehouse, merged: DataFrame, run_time: datetime
    ) -> None:
        """Enqueue the changed rows in batches within the spreadsheet's limits. Notes are never sent."""
        batches = batch_rows(merged.filter("changed").select(*self.cells), self.keys)
        self.handover(warehouse).write(
            batches.select(timestamp_literal(run_time).alias("queued_at"), "*"),
            "append",
        )

    def handover(self, warehouse: Warehouse) -> Table:
        """Return the table of queued batches. Batches are idempotent upserts, so they are safe to resend."""
        return warehouse.section("handover").table(
            self.table_id.lower(), HANDOVER_SCHEMA
        )

    def save(self, warehouse: Warehouse, merged: DataFrame) -> None:
        """Save the merged table. Call this last: once it is saved, a rerun no longer detects the changes."""
        snapshot = merged.select(*self.columns, "seq")
        self._table(warehouse, snapshot).replace_partitions(
            snapshot.withColumn("doc_id", F.lit(self.doc_id)), rebalance=False
        )

    def _table(self, warehouse: Warehouse, schema_df: DataFrame) -> Table:
        return warehouse.section("sync").table(
            self.table_id.lower(), schema_df.schema, ["doc_id"]
        )
