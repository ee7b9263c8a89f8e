"""Readers that union per-tenant sources into one DataFrame with a ``client`` column.

Downstream jobs then run once for all tenants, with ``client`` in every key.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from civiclake import files
from civiclake.operators.bounded import collect_metadata, create_empty_df
from civiclake.operators.columns import conform_to_schema, union_all
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Table

FETCH_SIZE = 10_000


def read_tenant_sources(
    tenants_df: DataFrame, read_fn: Callable[[Row], DataFrame], schema: str
) -> DataFrame:
    """Union one source per registered tenant, conforming each to ``schema`` to handle schema drift.

    ``read_fn`` takes a tenant's registry row and reads its source, which may be in any format.
    """
    spark = tenants_df.sparkSession
    output_schema = f"client string, {schema}"

    def read_and_conform(tenant: Row) -> DataFrame:
        return conform_to_schema(
            read_fn(tenant).drop("client"), output_schema, {"client": tenant.client}
        )

    tenants = collect_metadata(tenants_df, "registered tenants")
    source_dfs = run_concurrently(
        spark, [partial(read_and_conform, tenant) for tenant in tenants]
    )
    return union_all([create_empty_df(spark, output_schema), *source_dfs])


def read_tenant_databases(
    tenants_df: DataFrame,
    server_url: str,
    table: str,
    schema: str,
    properties: Mapping[str, str] | None = None,
    partition_col: str = "id",
    num_partitions: int = 4,
) -> DataFrame:
    """Read ``table`` from each tenant database at ``<server_url>/<database_name>`` over JDBC and union the results.

    Each database is queried for the bounds of the integer column ``partition_col``, then read in
    ``num_partitions`` partitions so that the largest tenant is not bottlenecked on a single task.
    """
    spark = tenants_df.sparkSession
    # Without a fetch size, the PostgreSQL driver buffers the entire result set in memory.
    options = {"fetchsize": str(FETCH_SIZE), **(properties or {})}

    def read_table(tenant: Row) -> DataFrame:
        url = f"{server_url}/{tenant.database_name}"
        bounds_query = f"(SELECT min({partition_col}) AS lowest, max({partition_col}) AS highest FROM {table}) AS bounds"
        lower, upper = spark.read.jdbc(url, bounds_query, properties=options).first()
        return spark.read.jdbc(
            url,
            table,
            partition_col,
            lower or 0,
            upper or 0,
            num_partitions,
            properties=options,
        )

    return read_tenant_sources(tenants_df, read_table, schema)


def read_tenant_folders(
    tenants_df: DataFrame, base_path: str, schema: str
) -> DataFrame:
    """Union the registered tenants' Parquet sources at ``<base_path>/client=<client>``.

    Schemas are inferred per tenant, and sources with the same schema share one scan, so the plan grows
    with the number of schema versions rather than tenants. Tenants without files contribute no rows.
    """
    spark = tenants_df.sparkSession
    output_schema = f"client string, {schema}"
    registered_clients = {
        row.client
        for row in collect_metadata(tenants_df.select("client"), "registered tenants")
    }
    paths = [
        path
        for client, path in Table(spark, base_path).partitions().items()
        if client in registered_clients and files.list_names(spark, path)
    ]

    def infer_schema(path: str) -> str:
        return spark.read.parquet(path).schema.toDDL()

    paths_by_schema: dict[str, list[str]] = defaultdict(list)
    for path, ddl in zip(
        paths,
        run_concurrently(spark, [partial(infer_schema, path) for path in paths]),
        strict=True,
    ):
        paths_by_schema[ddl].append(path)
    source_dfs = [
        spark.read.schema(f"{ddl}, client string")
        .option("basePath", base_path)
        .parquet(*group_paths)
        for ddl, group_paths in paths_by_schema.items()
    ]
    return union_all(
        [
            create_empty_df(spark, output_schema),
            *[conform_to_schema(df, output_schema) for df in source_dfs],
        ]
    )


def with_questionnaire_ids(tenants_df: DataFrame, config_json: str) -> DataFrame:
    """Set ``questionnaire_ids`` from JSON such as ``{"a_client": [1, 2]}``. Unlisted tenants get an empty array.

    Raises ``ValueError`` unless ``config_json`` is an object whose values are lists of 64-bit integers or nulls.
    """

    def is_id_list(ids: object) -> bool:
        return isinstance(ids, list) and all(
            x is None or type(x) is int and -(2**63) <= x < 2**63 for x in ids
        )

    try:
        ids_by_client = json.loads(config_json)
    except ValueError:
        ids_by_client = None
    if not isinstance(ids_by_client, dict) or not all(
        map(is_id_list, ids_by_client.values())
    ):
        raise ValueError("the questionnaire setting must be a JSON object of id lists")
    ids_map = F.from_json(F.lit(json.dumps(ids_by_client)), "map<string,array<bigint>>")
    return tenants_df.withColumn(
        "questionnaire_ids", F.coalesce(F.try_element_at(ids_map, "client"), F.array())
    )
