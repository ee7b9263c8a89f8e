"""Tests for repointing cards and dashboards to a tenant's database, alert recipients and provisioning."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civiclake.plans.dashboards import duckdb_sql
from civiclake.plans.dashboards.alerts import alert_recipients
from civiclake.plans.dashboards.health import broken_cards
from civiclake.plans.dashboards.objects import read_tables
from civiclake.plans.dashboards.provisioning import (
    ALERT_SCHEDULE,
    dashboard_provisioning,
)
from civiclake.plans.dashboards.repoint import (
    card_field_usage,
    card_repoint,
    dashboard_repoint,
)
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql


def field(field_id, options=None) -> list:
    return ["field", field_id, options]


def tile(card_id: int, database_id: int | None, *field_ids: int) -> dict:
    filters = [{"target": ["dimension", field(field_id)]} for field_id in field_ids]
    return {
        "card": {"id": card_id, "database_id": database_id},
        "parameter_mappings": filters,
    }


def read_bodies_by_key(table, key_column: str) -> dict:
    return {
        key: json.loads(body)
        for key, body in collect_sorted_rows(table.read(), key_column, "body")
    }


@pytest.fixture
def tool(landing):
    """Seed BI metadata. For north, template table 12 maps to 50, fields 12 and 123 to 123 and 8; 5 is unmapped."""
    # The email addresses are dummy test values.
    north = {
        "client": "north",
        "database_id": 100,
        "language": "nl",
        "alert_emails": [" Ada@x.example\xa0", "who@x.example"],
    }
    landing.add(
        "tenants",
        [
            north,
            {"client": "south", "database_id": 101, "alert_emails": [None]},
            {"client": "east", "database_id": 102},
        ],
        collection_name="Home",
    )
    landing.add_objects(
        "bi_user",
        [
            {"id": 1, "email": "ada@x.example"},
            {"id": 2, "email": "ADA@x.example"},
            {"id": "3", "email": "ada@x.example"},
            {"id": 4, "email": " "},
        ],
    )
    tables = [
        (12, 1, "prod", {12: "a", 123: "b", 5: "c"}),
        (49, 100, "prod", {900: "a", 901: "c"}),
        (50, 100, "prod", {123: "a", 7: "b", 8: "b", 9: "C"}),
        (51, 100, "public", {902: "a"}),
    ]
    landing.add_objects(
        "bi_table",
        [
            {
                "id": table_id,
                "db_id": database_id,
                "schema": schema,
                "name": "users",
                "fields": [{"id": k, "name": v} for k, v in fields.items()],
            }
            for table_id, database_id, schema, fields in tables
        ],
    )
    return landing


def test_card_repoint_remaps_ids_once_and_preserves_other_values(
    spark, tool, warehouse
):
    def build_query(db_id: int, table_id: int, field_id: int) -> dict:
        non_refs = {
            "sql": '["field",12,null] {"source-table":12}',
            "my-source-table": 12,
            "not first": ["x", "field", 12],
        }
        joins = [{"source-table": "card__12"}, {"source-table": 77, "database": 1}]
        fields = [
            field(field_id, {"nested": field(field_id)}),
            field(5),
            field("12"),
            field(1234),
            ["field", field_id],
        ]
        return {
            "database": db_id,
            "query": {
                "source-table": table_id,
                "joins": joins,
                "fields": fields,
                **non_refs,
            },
        }

    tool.add_objects(
        "bi_card",
        [
            {"id": 1},
            {"id": 1, "database_id": 1, "dataset_query": build_query(1, 12, 12)},
            {"id": 2},
        ],
        parent="north",
    )
    tool.add_objects("bi_card", [{"id": 3}], parent="gone")
    with_query, without_query = collect_sorted_rows(
        card_repoint(spark, tool.path, warehouse.root)
    )
    assert json.loads(with_query[3]) == build_query(100, 50, 123)
    assert with_query[4:] == ([50, 77], [5, 123, 1234], 3)
    assert without_query == (2, "north", 100, None, [], [], 0)
    assert read_bodies_by_key(warehouse.table("repointed_cards"), "card_id")[1] == {
        "id": 1,
        "database_id": 100,
        "dataset_query": build_query(100, 50, 123),
    }
    assert collect_sorted_rows(
        warehouse.table("unmapped_card_ids").read(), "kind", "unmapped_id"
    ) == [
        ("field", 5),
        ("field", 1234),
        ("table", 77),
    ]
    assert collect_sorted_rows(card_field_usage(spark, tool.path)) == [
        (1, 5, 1, True),
        (1, 12, 3, True),
        (1, 1234, 1, False),
    ]


def test_repointed_sample_cards_match_reference_implementation(spark, samples):
    source_dir = str(samples / "sf0.01")
    repointed_df = card_repoint(spark, source_dir)
    assert_matches_sql(
        repointed_df.drop("dataset_query"), duckdb_sql.REPOINTED_CARD_IDS, source_dir
    )

    table_id_map = {
        (r["client"], r["old_table_id"]): r["new_table_id"]
        for r in run_sql(duckdb_sql.TABLE_CROSSWALK, source_dir).to_pylist()
    }
    field_id_map = {
        (r["client"], r["old_field_id"]): r["new_field_id"]
        for r in run_sql(duckdb_sql.FIELD_CROSSWALK, source_dir).to_pylist()
    }
    raw_cards = run_sql(
        "SELECT body FROM api_objects WHERE kind = 'bi_card' AND json_valid(body) ORDER BY seq",
        source_dir,
    )
    originals = {
        card.get("id"): card for card in map(json.loads, raw_cards["body"].to_pylist())
    }

    def remap_ids(node, client: str, key: str | None = None):
        match node:
            case dict():
                return {
                    name: remap_ids(value, client, name) for name, value in node.items()
                }
            case ["field", int(old_id), *rest]:
                return [
                    "field",
                    field_id_map.get((client, old_id)) or old_id,
                    *remap_ids(rest, client),
                ]
            case list():
                return [remap_ids(item, client) for item in node]
        return table_id_map.get((client, node), node) if key == "source-table" else node

    for card in repointed_df.collect():
        expected = remap_ids(originals[card.card_id]["dataset_query"], card.client) | {
            "database": card.database_id
        }
        assert json.loads(card.dataset_query) == expected


def test_only_single_database_dashboards_are_repointed(spark, tool, warehouse):
    tool.add_objects(
        "bi_card",
        [{"id": n, "dataset_query": {"query": {"source-table": 12}}} for n in (1, 2)],
    )
    dashboards = {
        1: {
            "id": 1,
            "dashcards": [tile(1, 1, 12, 5), tile(1, 1, 123, 900), tile(9, None, 12)],
        },
        2: {"id": 2, "dashcards": [tile(2, 1, 12), tile(3, 2)]},
        3: {"id": 3, "name": "no tiles"},
    }
    tool.add_objects("bi_dashboard", dashboards.values(), parent="north")
    assert collect_sorted_rows(
        dashboard_repoint(spark, tool.path, warehouse.root).drop("client")
    ) == [
        (1, "switched", [1], [1], [5, 8, 123, 900]),
        (2, "mixed", [1, 2], [2, 3], [12]),
        (3, "empty", [], [], []),
    ]
    repointed = {
        "id": 1,
        "dashcards": [tile(1, 100, 123, 5), tile(1, 100, 8, 900), tile(9, None, 12)],
    }
    assert read_bodies_by_key(
        warehouse.table("repointed_dashboards"), "dashboard_id"
    ) == dashboards | {1: repointed}
    (card,) = warehouse.table("repointed_dashboard_cards").read().collect()
    assert json.loads(card.dataset_query) == {
        "database": 100,
        "query": {"source-table": 50},
    }
    assert collect_sorted_rows(
        warehouse.table("mixed_dashboards").read(), "dashboard_id"
    ) == [(2,)]


@pytest.mark.parametrize("job", [card_repoint, dashboard_repoint])
def test_repoint_rejects_empty_target_schema(spark, landing, job):
    with pytest.raises(ValueError, match="schema"):
        job(spark, landing.path, schema="")


def test_alert_emails_resolve_to_latest_user(spark, tool, warehouse):
    assert collect_sorted_rows(alert_recipients(spark, tool.path, warehouse.root)) == [
        ("north", 1, "ada@x.example", 2, True),
        ("north", 2, "who@x.example", None, True),
        ("south", 1, "", None, False),
    ]
    assert collect_sorted_rows(warehouse.table("alert_recipients").read()) == [
        ("north", [2])
    ]
    assert collect_sorted_rows(
        warehouse.table("unresolved_alert_addresses").read(), "email"
    ) == [("",), ("who@x.example",)]
    assert collect_sorted_rows(
        warehouse.table("failed_alert_tenants").read(), "client"
    ) == [("east",), ("south",)]


@pytest.fixture
def library(tool):
    """Copy the BI tables to the template library and return a function that adds objects and registers templates."""
    tables = pq.read_table(
        f"{tool.path}/api_objects.parquet",
        columns=["kind", "body"],
        filters=[("kind", "=", "bi_table")],
    )
    tool.add("template_objects", tables.to_pylist())

    def add_templates(
        cards: list[dict], tiles: dict[int, list], templates: list[tuple]
    ) -> None:
        tool.add("template_objects", [{"body": card} for card in cards], kind="bi_card")
        dashboards = [
            {"body": {"id": object_id, "dashcards": dashcards}}
            for object_id, dashcards in tiles.items()
        ]
        tool.add("template_objects", dashboards, kind="bi_dashboard")
        tool.add(
            "dashboard_templates",
            [
                dict(zip(("role", "language", "object_id"), row, strict=True))
                for row in templates
            ],
        )

    return add_templates


def test_provisioning_creates_localised_deep_copies(spark, tool, library, warehouse):
    library(
        [
            {"id": n, "name": f"Card {n}", "dataset_query": {"tags": [field(12)]}}
            for n in (1, 2)
        ],
        {
            1: [tile(1, 1, 12), tile(1, 1)],
            2: [tile(2, 1), tile(404, 1)],
            3: [tile(1, 1), tile(2, 2)],
        },
        [
            ("global", "nl", 3),
            ("global", "nl", 1),
            ("global", "fr", 2),
            ("local", "fr", 3),
            ("alert", "fr", 2),
        ],
    )
    report_df = dashboard_provisioning(spark, tool.path, warehouse.root)
    first_run = collect_sorted_rows(report_df)
    columns = (
        "client",
        "role",
        "name",
        "status",
        "cards",
        "missing_cards",
        "unmapped_ids",
    )
    assert collect_sorted_rows(report_df.filter("client != 'east'"), *columns) == [
        ("north", "alert", "Card 2", "provisioned", 1, 0, 0),
        ("north", "global", "Globaal dashboard 🌍", "provisioned", 1, 0, 0),
        ("north", "local", "Lokaal dashboard 📍", "mixed_template", 0, 0, 0),
        ("north", "moderation", "Modération", "no_template", 0, 0, 0),
        ("south", "alert", "Card 2", "no_recipients", 0, 0, 0),
        ("south", "global", "Tableau de bord global 🌍", "missing_cards", 1, 1, 1),
        ("south", "local", "Tableau de bord local 📍", "mixed_template", 0, 0, 0),
        ("south", "moderation", "Modération", "no_template", 0, 0, 0),
    ]

    def collect_north_rows(table_name: str) -> list:
        return (
            warehouse.section("provisioning")
            .table(table_name)
            .read()
            .filter("client = 'north'")
            .collect()
        )

    (dashboard,), (alert,) = collect_north_rows("dashboards"), collect_north_rows(
        "alerts"
    )
    cards = {card.role: json.loads(card.body) for card in collect_north_rows("cards")}
    copy_id = cards["global"]["id"]
    assert dashboard.collection == "Home/Generieke dashboards"
    assert json.loads(dashboard.body)["dashcards"] == [
        tile(copy_id, 100, 123),
        tile(copy_id, 100),
    ]
    assert cards["global"]["dataset_query"] == {"database": 100, "tags": [field(123)]}
    assert (alert.card_id, alert.user_ids, alert.schedule) == (
        cards["alert"]["id"],
        [2],
        ALERT_SCHEDULE,
    )
    assert (
        collect_sorted_rows(dashboard_provisioning(spark, tool.path, warehouse.root))
        == first_run
    )


def test_provisioning_copies_upstream_cards_and_repoints_queries_and_metadata(
    spark, tool, library, warehouse
):
    def build_card(
        card_id: int, source_table: int | str, joined_table: int | str, field_id: int
    ) -> dict:
        query = {
            "source-query": {"source-table": source_table},
            "joins": [{"source-table": joined_table}],
        }
        metadata = [{"field_ref": field(field_id)}]
        return {
            "id": card_id,
            "name": str(card_id),
            "dataset_query": {"query": query},
            "result_metadata": metadata,
        }

    cards = [
        build_card(1, "card__2", 12, 12),
        build_card(2, 12, "card__3", 12),
        build_card(3, "card__1", 12, 12),
        build_card(4, 12, 12, 5),
    ]
    library(cards, {1: [tile(1, 1)]}, [("global", "fr", 1), ("alert", "fr", 4)])
    report_df = dashboard_provisioning(spark, tool.path, warehouse.root).filter(
        "client = 'north' AND cards > 0"
    )
    assert collect_sorted_rows(report_df, "role", "status", "cards") == [
        ("alert", "unmapped_ids", 1),
        ("global", "provisioned", 3),
    ]
    assert warehouse.section("provisioning").table("alerts").read().isEmpty()

    cards_df = (
        warehouse.section("provisioning")
        .table("cards")
        .read()
        .filter("client = 'north' AND role = 'global'")
    )
    card_1, card_2, card_3 = sorted(
        (json.loads(row.body) for row in cards_df.collect()),
        key=lambda card: card["name"],
    )
    for actual, expected in [
        (card_1, build_card(1, f"card__{card_2['id']}", 50, 123)),
        (card_2, build_card(2, 50, f"card__{card_3['id']}", 123)),
        (card_3, build_card(3, f"card__{card_1['id']}", 50, 123)),
    ]:
        assert actual["dataset_query"] == expected["dataset_query"] | {"database": 100}
        assert actual["result_metadata"] == expected["result_metadata"]


def test_provisioning_does_not_broadcast_the_card_library(
    spark, tool, library, warehouse, monkeypatch, capsys
):
    def checkpoint_and_explain(df):
        checkpointed_df = original_checkpoint(df)
        df.explain("formatted")
        return checkpointed_df

    cards = [
        {"id": n, "description": "draft " * 100, "dataset_query": {"tags": [field(12)]}}
        for n in range(900)
    ]
    library(cards, {1: [tile(1, 1), tile(2, 1)]}, [("global", "fr", 1)])
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_explain)
    report_df = dashboard_provisioning(spark, tool.path, warehouse.root)
    assert collect_sorted_rows(
        report_df.filter("status = 'provisioned'"), "client", "role", "cards"
    ) == [("north", "global", 2)]
    broadcast_row_counts = re.findall(
        r"BroadcastQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, broadcast_row_counts)) < 20


def test_planner_does_not_underestimate_parsed_object_size(spark, landing, capsys):
    landing.add_objects(
        "bi_table", [{"id": n, "name": f"table {n}"} for n in range(2000)]
    )
    file_bytes = sum(
        path.stat().st_size
        for path in Path(landing.path, "api_objects.parquet").iterdir()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", file_bytes // 10)
    session.range(10**9).toDF("table_id").join(
        read_tables(session, landing.path), "table_id", "left"
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastExchange" not in plan
    assert plan.count("parseJson") == 1


def test_broken_cards_include_downstream_dependents(spark, tool):
    queries = {
        1: {"source-table": 12, "breakout": [field(123)]},
        2: {"source-table": 12, "breakout": [field(1234)]},
        3: {"source-table": "card__1", "joins": [{"source-table": "card__2"}]},
        4: {"source-table": "card__3"},
        5: {"source-table": "card__99"},
        6: {"source-table": "card__1"},
    }
    tool.add_objects(
        "bi_card",
        [
            {"id": card_id, "dataset_query": {"query": query}}
            for card_id, query in queries.items()
        ],
    )
    assert collect_sorted_rows(broken_cards(spark, tool.path), "card_id", "steps") == [
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 1),
    ]
