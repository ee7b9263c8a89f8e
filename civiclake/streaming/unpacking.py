"""Parse the raw responses saved by fetchers into landing tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.columns import union_all
from civiclake.operators.keyed import get_latest_records
from civiclake.operators.numbering import with_exclusive_prefix_sum
from civiclake.operators.skew import spread
from civiclake.scratch import checkpoint
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Partitioning, Table, Warehouse
from civiclake.sources.landing import file_stream_reader
from civiclake.sources.responses import (
    RESPONSE_SCHEMA,
    SOURCE_PARSERS,
    landed_schema,
    split_by_source,
    with_items,
)
from civiclake.sources.schemas import ID_RANGE, SNAPSHOTS
from civiclake.streaming.runner import run_stream

log = logging.getLogger(__name__)

IDS_PER_PARTITION = 1_000_000


def unpack_responses(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Parse new raw responses into the landing folder ``output_dir``, and return the row count of each source.

    Records, resources and objects are appended. Invoices and invoice lines are upserted from their latest
    response, rewriting only the id range partitions affected by a batch.
    Responses that cannot be fully parsed are quarantined in ``unreadable_responses`` so they do not block later ones.
    Writes are idempotent: each item is written once, even if its response is redelivered.
    """
    landing = Warehouse(spark, output_dir)
    raw_df = file_stream_reader(spark, RESPONSE_SCHEMA).json(
        f"{source_dir}/responses", mode="FAILFAST"
    )
    run_stream(
        raw_df,
        lambda batch_df, _: _write_landing_batch(landing, batch_df),
        landing,
        "unpack_responses",
        every,
    )
    count_dfs = [
        _get_source_table(landing, name)
        .read()
        .selectExpr(f"'{name}' AS source", "count(*) AS row_count")
        for name in SOURCE_PARSERS
    ]
    return union_all(count_dfs)


def _write_landing_batch(landing: Warehouse, batch_df: DataFrame) -> None:
    body_if_unreadable = F.when(F.isnull("items"), F.col("body"))
    deduplicated_df = spread(batch_df, "response_id").dropDuplicates(["response_id"])
    responses_df = checkpoint(
        with_items(deduplicated_df).withColumn("body", body_if_unreadable)
    )
    sequenced_df = _with_first_seq(landing, responses_df.filter("items IS NOT NULL"))
    unreadable_df = responses_df.filter("items IS NULL").drop("items")
    if not unreadable_df.isEmpty():
        log.warning(
            "unreadable responses: see %s", landing.path("unreadable_responses")
        )
    run_concurrently(
        batch_df.sparkSession,
        [
            *[
                partial(_write_source_rows, landing, name, df)
                for name, df in split_by_source(sequenced_df).items()
            ],
            partial(
                _append_new_rows,
                landing.table("unreadable_responses", RESPONSE_SCHEMA),
                unreadable_df,
                "response_id",
            ),
        ],
    )


def _with_first_seq(landing: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Add ``first_seq``, the number of items ingested before each response.

    The offset is persisted, so a redelivered response keeps its original value.
    """
    offsets = landing.section("_state").table(
        "item_numbers", "response_id bigint, size int, first_seq bigint"
    )
    sizes_df = responses_df.selectExpr("response_id", "size(items) AS size")
    (min_response_id,) = sizes_df.select(F.min("response_id")).first()
    (next_seq,) = (
        offsets.read().selectExpr("coalesce(max(first_seq + size), 0)").first()
    )
    is_recent = F.col("response_id") >= min_response_id
    new_df = sizes_df.join(offsets.read().filter(is_recent), "response_id", "left_anti")
    new_offsets_df = with_exclusive_prefix_sum(
        new_df, "first_seq", F.col("size"), ["response_id"]
    )
    offsets.write(
        new_offsets_df.withColumn("first_seq", F.col("first_seq") + next_seq), "append"
    )
    return responses_df.join(
        offsets.read().filter(is_recent).drop("size"), "response_id"
    )


def _write_source_rows(landing: Warehouse, name: str, rows: DataFrame) -> None:
    table = _get_source_table(landing, name)
    if not table.exists():
        # Write an empty file so that readers can infer the schema.
        Table(
            landing.spark,
            f"{table.path}/{ID_RANGE}=0" if name in SNAPSHOTS else table.path,
        ).write(table.read())
    if name in SNAPSHOTS:
        by_range = Partitioning(ID_RANGE, "bigint", f"id DIV {IDS_PER_PARTITION}")
        snapshot, rows = landing.keyed_table(
            f"{name}.parquet", table.schema, ["id"], by_range
        ), checkpoint(rows)
        snapshot.merge(
            rows,
            lambda existing_df: get_latest_records(
                existing_df.unionByName(rows), ["id"], F.struct("response_id", "seq")
            ),
        )
    else:
        _append_new_rows(table, rows, "seq")


def _append_new_rows(table: Table, rows: DataFrame, counter: str) -> None:
    """Append rows not already in the table. The ``counter`` column increases over time, so older files are skipped."""
    (min_counter,) = rows.select(F.min(counter)).first()
    if min_counter is not None:
        table.write(
            rows.join(
                table.read().filter(F.col(counter) >= min_counter), counter, "left_anti"
            ),
            "append",
        )


def _get_source_table(landing: Warehouse, name: str) -> Table:
    return landing.table(f"{name}.parquet", landed_schema(name))
