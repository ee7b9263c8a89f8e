"""Tests for landing source readers, table and outbox sinks, and scratch storage."""

import json
import uuid
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from civiclake import scratch
from civiclake.errors import (
    JOB_FAILURES,
    DeliveryError,
    SourceSchemaError,
    TableExistsError,
)
from civiclake.operators.bounded import create_literal_df
from civiclake.session import (
    REQUIRED_SETTINGS,
    apply_missing_settings,
    run_concurrently,
)
from civiclake.sinks.jdbc import write_to_database
from civiclake.sinks.loads import run_loads
from civiclake.sinks.outbox import Outbox, batch_rows
from civiclake.sinks.tables import Partitioning, Table, Warehouse
from civiclake.sources.landing import verify_sources
from civiclake.sources.per_tenant import (
    read_tenant_databases,
    read_tenant_folders,
    read_tenant_sources,
    with_questionnaire_ids,
)
from civiclake.streaming.delivery import deliver, deliver_new
from tests.support import collect_sorted_rows, stop_after


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    invoice_lines_df = create_literal_df(spark, [("1", "x")], "id string, name string")
    invoice_lines_df.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    with pytest.raises(
        SourceSchemaError,
        match="id should be bigint but is string; debit should be double but is missing",
    ):
        verify_sources(spark, str(tmp_path), "invoice_lines")


def test_tenant_folders_are_unioned_by_column_name(spark, tmp_path):
    def write_partition(client: str, row: tuple, schema: str) -> None:
        df = create_literal_df(spark, [row], schema).withColumn("client", F.lit(client))
        df.write.partitionBy("client").parquet(str(tmp_path), mode="append")

    write_partition("007", (1, "f", 3), "id int, gender string, visits int")
    write_partition("a/b", ("12", 1), "Visits string, id bigint")
    write_partition("unregistered", (1, "m", 5), "id int, gender string, visits int")
    tenants_df = create_literal_df(
        spark, [("007",), ("a/b",), ("without files",)], "client string"
    )
    unioned_df = read_tenant_folders(
        tenants_df, str(tmp_path), "id bigint, gender string, visits bigint"
    )
    assert collect_sorted_rows(unioned_df) == [("007", 1, "f", 3), ("a/b", 1, None, 12)]


def test_tenant_sources_support_custom_reader(spark, tmp_path):
    (tmp_path / "north_db.csv").write_text("visits,id\n4,1\n")
    (tmp_path / "south_db.csv").write_text("id\n")
    tenants_df = create_literal_df(
        spark,
        [("north", "north_db"), ("south", "south_db")],
        "client string, database_name string",
    )

    def read_csv(tenant):
        return spark.read.csv(f"{tmp_path}/{tenant.database_name}.csv", header=True)

    assert collect_sorted_rows(
        read_tenant_sources(tenants_df, read_csv, "id int, visits int")
    ) == [("north", 1, 4)]


def test_tenant_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    reads = []

    def fake_jdbc(_, url, table, *partition_args, properties):
        if not partition_args:
            return create_literal_df(spark, [(5, 90)], "lowest int, highest int")
        reads.append((url, table, *partition_args, properties))
        return spark.range(1)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    tenants_df = create_literal_df(
        spark, [("north", "north_db")], "client string, database_name string"
    )
    # The server and user are fictitious.
    unioned_df = read_tenant_databases(
        tenants_df,
        "jdbc:postgresql://db.example",
        "prod.users",
        "id int",
        {"user": "reader"},
    )
    assert collect_sorted_rows(unioned_df) == [("north", 0)]
    options = {"fetchsize": "10000", "user": "reader"}
    assert reads == [
        ("jdbc:postgresql://db.example/north_db", "prod.users", "id", 5, 90, 4, options)
    ]


def test_jdbc_write_serializes_nested_columns_and_truncates_table(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *args: writes.append((writer._df, *args)),
    )
    write_to_database(
        spark.range(1).selectExpr("id", "array('a') AS `x.y`"),
        "jdbc:postgresql://db.example/bi",
        "t",
    )
    ((written_df, _, _, mode, options),) = writes
    assert (collect_sorted_rows(written_df), mode, options["truncate"]) == (
        [(0, '["a"]')],
        "overwrite",
        "true",
    )


def test_questionnaire_ids_default_to_empty_list(spark):
    tenants_df = create_literal_df(spark, [("north",), ("south",)], "client string")
    assert collect_sorted_rows(
        with_questionnaire_ids(tenants_df, '{"north": [9, 2], "gone": [1]}')
    ) == [
        ("north", [9, 2]),
        ("south", []),
    ]


@pytest.mark.parametrize(
    "setting",
    ["", "[]", '{"a": 1}', '{"a": null}', '{"a": ["1"]}', '{"a": [true]}', "{} {}"],
)
def test_invalid_questionnaire_ids_setting_is_rejected(spark, setting):
    with pytest.raises(ValueError, match="object of id lists"):
        with_questionnaire_ids(create_literal_df(spark, [], "client string"), setting)


def test_write_modes(spark, warehouse):
    table = warehouse.table("numbers", "id bigint")
    assert collect_sorted_rows(table.read()) == []
    table.write(spark.range(0), "fail")
    with pytest.raises(TableExistsError):
        table.write(spark.range(5), "fail")
    table.write(spark.range(1), "append")
    table.write(spark.range(2), "append")
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]
    table.write(spark.range(7, 8), "replace")
    assert collect_sorted_rows(table.read()) == [(7,)]
    with pytest.raises(ValueError, match="mode must be"):
        table.write(spark.range(1), "merge")


def test_run_loads_reports_rejected_writes_and_raises_other_errors(spark, warehouse):
    df = create_literal_df(spark, [("north",), ("north",)], "client string")
    table = warehouse.table("acts", df.schema)
    outcomes_df = run_loads(
        table, [("fail", df), ("append", df), ("fail", df), ("replace", df.limit(0))]
    )
    assert [row[2:] for row in collect_sorted_rows(outcomes_df)] == [
        ("written", 2, 1),
        ("written", 4, 1),
        ("refused", 4, 1),
        ("written", 0, 0),
    ]
    with pytest.raises(JOB_FAILURES):
        run_loads(
            table, [("append", df.selectExpr("string(raise_error(client)) AS client"))]
        )


@pytest.fixture
def keyed(spark, warehouse):
    schema = "day date, host string, calls int"
    table = warehouse.keyed_table(
        "usage", schema, ["day", "host"], Partitioning.by_month("day")
    )
    initial_rows = [
        (date(2025, 1, 1), "a", 1),
        (date(2025, 2, 1), None, 2),
        (date(2025, 2, 1), "a", 3),
    ]
    table.upsert(create_literal_df(spark, initial_rows, schema))
    return SimpleNamespace(
        table=table,
        stored=initial_rows,
        frame=lambda *rows: create_literal_df(spark, rows, schema),
    )


def test_upsert_rewrites_only_affected_partitions(keyed, warehouse):
    january_dir = Path(warehouse.path("usage")) / "partition_month=2025-01-01"
    files_before = set(january_dir.iterdir())
    february_df = keyed.frame((date(2025, 2, 1), None, 20), (date(2025, 2, 2), "b", 4))
    assert keyed.table.upsert(february_df) == {date(2025, 2, 1)}
    assert keyed.table.upsert(keyed.frame()) == set()
    assert collect_sorted_rows(keyed.table.read(), "calls") == [(1,), (3,), (4,), (20,)]
    assert set(january_dir.iterdir()) == files_before


def test_removing_keys_can_empty_a_partition(keyed):
    keyed.table.remove(
        keyed.frame((date(2025, 1, 1), "a", None), (date(2025, 2, 1), None, None))
    )
    assert collect_sorted_rows(keyed.table.read()) == keyed.stored[2:]


def test_upsert_writes_merged_partition_once(keyed, monkeypatch):
    save_calls, original_save = [], Table._save
    monkeypatch.setattr(
        Table, "_save", lambda *args: save_calls.append(original_save(*args))
    )
    keyed.table.upsert(keyed.frame((date(2025, 2, 1), "a", 30)))
    assert len(save_calls) == 1 and collect_sorted_rows(
        keyed.table.read(), "calls"
    ) == [(1,), (2,), (30,)]


def test_upsert_recovers_from_interrupted_partition_swap(keyed, warehouse):
    updates_df = keyed.frame((date(2025, 2, 1), "a", 30))
    with stop_after(2) as blocked_writes:
        keyed.table.upsert(updates_df)
    assert (
        blocked_writes
        and not Path(warehouse.path("usage"), "partition_month=2025-02-01").exists()
    )
    keyed.table.upsert(updates_df)
    assert collect_sorted_rows(keyed.table.read(), "calls") == [(1,), (2,), (30,)]
    assert not list(Path(warehouse.path("usage"), "_pending").iterdir())


def test_failed_upsert_leaves_table_unchanged(keyed):
    failing_df = keyed.table.read().withColumn(
        "calls", F.expr("if(calls = 3, raise_error('lost'), 0)")
    )
    with pytest.raises(JOB_FAILURES):
        keyed.table.upsert(failing_df)
    assert collect_sorted_rows(keyed.table.read()) == keyed.stored


def test_warehouse_prevents_path_traversal(spark, warehouse):
    warehouse.publish("../été *", spark.range(1))
    assert warehouse.names() == ["../été *"]
    for invalid_call in (
        lambda: warehouse.path(".."),
        lambda: warehouse.archive("/elsewhere"),
        lambda: Warehouse(spark, ""),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_archiving_preserves_data(spark, warehouse):
    warehouse.publish("old", spark.range(2))
    warehouse.archive(warehouse.path("old"))
    (archived_path,) = Path(warehouse.root).glob("_archive/*/old")
    assert warehouse.names() == []
    assert spark.read.parquet(str(archived_path)).count() == 2


def test_outbox_deduplicates_messages_by_key(spark, warehouse):
    outbox = Outbox(warehouse, "greetings")
    for names in ([("a",), ("a",), (None,)], [(None,), ("",)]):
        outbox.post(
            create_literal_df(spark, names, "name string"),
            ["name"],
            F.expr("'hello ' || coalesce(name, '?')"),
        )
    assert collect_sorted_rows(outbox.read(), "payload") == [
        ("hello ",),
        ("hello ?",),
        ("hello a",),
    ]


def test_drain_retries_failed_messages_and_skips_recorded_deliveries(
    spark, warehouse, tmp_path
):
    sent_log = tmp_path / "sent.txt"

    def make_sender(failing_position: int):
        def send(message: dict) -> None:
            if message["position"] == failing_position:
                raise ConnectionError("busy")
            with sent_log.open("a") as file:
                file.write(f"{message['position']}={message['payload']} ")

        return send

    outbox = Outbox(warehouse, "greetings")
    outbox.post(
        create_literal_df(spark, [(None,), ("b",), ("B",)], "name string"),
        ["name"],
        F.expr("coalesce(name, '?')"),
    )
    with pytest.raises(DeliveryError, match="1 of 3 .* ConnectionError"):
        outbox.drain(make_sender(failing_position=2))
    assert collect_sorted_rows(outbox.pending(), "subject") == [(["b"],)]
    with stop_after(0):
        outbox.drain(make_sender(failing_position=0))
    assert [outbox.drain(make_sender(failing_position=0)) for _ in range(2)] == [1, 0]
    assert sorted(sent_log.read_text().split()) == ["1=B", "2=b", "2=b", "3=?"]


def test_batches_respect_size_limit_and_deliver_all_rows(spark, tmp_path):
    df = spark.range(5000).withColumn("note", F.lit(None).cast("string"))
    deliver(
        batch_rows(df, ["id"]),
        lambda payload: (tmp_path / uuid.uuid4().hex).write_text(payload),
    )
    batches = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert max(map(len, batches)) == 200
    assert len(batches) <= 5000 / 200 + 8
    records = sorted(
        (record for batch in batches for record in batch),
        key=lambda record: record["id"],
    )
    assert records == [{"id": i, "note": None} for i in range(5000)]


def test_delivery_preserves_run_order_and_skips_sent_batches(
    spark, warehouse, tmp_path
):
    sent_log = tmp_path / "sent.txt"

    def send(payload: str) -> None:
        with sent_log.open("a") as file:
            file.write(payload)

    queue = warehouse.section("handover").table(
        "people", "queued_at timestamp_ntz, payload string"
    )
    for batches in (
        [(datetime(2025, 1, 2), "b"), (datetime(2025, 1, 1), "a")],
        [(datetime(2025, 1, 3), "c")],
    ):
        queue.write(create_literal_df(spark, batches, queue.schema), "append")
        deliver_new(warehouse, queue, send)
    assert sent_log.read_text() == "abc"


def test_scratch_uses_session_checkpoint_dir_and_removes_only_its_own_folder(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR_KEY, str(tmp_path))
    (tmp_path / "of another run").mkdir()
    with scratch.scratch_folder(session) as scratch_dir:
        assert Path(scratch_dir).parent == tmp_path
        (Path(scratch_dir) / "part").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["of another run"]


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session)


def test_apply_missing_settings_preserves_existing_values(spark):
    session = spark.newSession()
    configured_key, missing_key = REQUIRED_SETTINGS
    session.conf.set(configured_key, "false")
    session.conf.unset(missing_key)
    apply_missing_settings(session)
    assert (session.conf.get(configured_key), session.conf.get(missing_key)) == (
        "false",
        "true",
    )


def test_concurrent_actions_all_run_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
