"""Commands that connect to external systems: tenant database ingestion and delivery via a user-supplied sender."""

from pkgutil import resolve_name

from pyspark.sql import SparkSession

from civiclake.plans.sync.target import HANDOVER_SCHEMA
from civiclake.sinks.jdbc import read_properties
from civiclake.sinks.outbox import Outbox
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source
from civiclake.sources.per_tenant import read_tenant_databases
from civiclake.sources.schemas import SCHEMAS
from civiclake.streaming.delivery import deliver_new

# Sources stored in each tenant's own database, mapped to the integer column used to partition the JDBC read.
TENANT_SOURCES = {
    "platform_users": "id",
    "platform_records": "id",
    "participations": "participation_id",
    "form_answers": "answer_id",
}


def land_tenant_databases(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    *,
    server_url: str,
    table: str,
    name: str,
    properties: str | None = None,
) -> None:
    """Ingest a table or view from every tenant database into the landing folder ``output_dir`` as source ``name``.

    Database URLs have the form ``<server_url>/<database_name>``. ``properties`` is the path to a JSON credentials file.
    """
    if name not in TENANT_SOURCES:
        raise ValueError(f"name must be one of {', '.join(TENANT_SOURCES)}")
    schema = SCHEMAS[name].replace("client string,", "")
    tenants_df = read_source(spark, source_dir, "tenants")
    df = read_tenant_databases(
        tenants_df,
        server_url,
        table,
        schema,
        read_properties(properties),
        TENANT_SOURCES[name],
    )
    Warehouse(spark, output_dir).publish(f"{name}.parquet", df)


def drain_outbox(
    spark: SparkSession, output_dir: str, *, outbox: str, sender: str
) -> None:
    """Deliver an outbox's pending messages through ``sender``, a function specified as ``package.module:function``.

    The sender runs on the executors, receives each message as a dict, and raises to reject it. Rejections fail the run.
    """
    warehouse = Warehouse(spark, output_dir)
    if outbox not in warehouse.section("outbox").names():
        raise ValueError(f"there is no outbox {outbox!r}")
    Outbox(warehouse, outbox).drain(resolve_name(sender))


def deliver_handover(
    spark: SparkSession,
    output_dir: str,
    *,
    table: str,
    sender: str,
    every: str | None = None,
) -> None:
    """Pass each queued batch of a synced table to ``sender`` as JSON, oldest run first."""
    warehouse = Warehouse(spark, output_dir)
    deliver_new(
        warehouse,
        warehouse.section("handover").table(table, HANDOVER_SCHEMA),
        resolve_name(sender),
        every,
    )
