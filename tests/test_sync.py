"""Tests for the spreadsheet sync jobs: prospects, articles, proposals and platforms."""

import json
from datetime import date, datetime

from civiclake.plans.platforms.history import history_table
from civiclake.plans.platforms.inventory import (
    change_outbox,
    platform_inventory_sync,
    version_changes,
    version_history,
)
from civiclake.plans.platforms.polls import deployment_flatten, platform_outages
from civiclake.plans.sync.content import (
    ARTICLES,
    PROPOSALS,
    help_articles_sync,
    proposal_sync,
)
from civiclake.plans.sync.orphans import sync_orphans
from civiclake.plans.sync.prospects import (
    PROSPECTS,
    new_prospects,
    prospect_outbox,
    prospect_sync,
)
from civiclake.sinks.tables import Table
from tests.support import collect_sorted_rows

# All names and addresses in this file are fictitious.
ADA = {"email": "ada@x.example", "firstName": "Ada", "lastName": None}
STORED_ADA = {
    "email": "ada@x.example",
    "prenom": "Ada",
    "structure": "Old",
    "notes": "call back",
}


def parse_payloads(df) -> list:
    return [json.loads(payload) for (payload,) in collect_sorted_rows(df, "payload")]


def test_prospect_matching_ignores_case_and_surrounding_whitespace(spark, landing):
    landing.add_records("sync", "Prospects", [(1, STORED_ADA), (2, STORED_ADA)])
    users = [
        ADA | {"email": "\tADA@x.example\xa0"},
        ADA | {"lastName": ""},
        ADA | {"lastName": " "},
        ADA | {"firstName": "Adà"},
    ]
    landing.add_objects("identity_user", [*users, "[]", None])
    assert collect_sorted_rows(new_prospects(spark, landing.path), "prenom", "nom") == [
        ("ada", ""),
        ("ada", ""),
        ("adà", None),
    ]


def test_prospect_sync_queues_notifications_and_upserts_once(spark, landing, warehouse):
    landing.add_records(
        "sync", "Prospects", [(1, STORED_ADA), (2, {"email": "kept@x.example"})]
    )
    new_user = {
        "email": "Bo@x.example",
        "createdTimestamp": 86_399_999,
        "attributes": {"structure": ["Town", "Other"]},
    }
    landing.add_objects("identity_user", [ADA, new_user, '{"email":'])
    columns = ("email", "date_de_creation", "structure", "notes", "notified")
    existing_rows = [
        ("ada@x.example", None, None, "call back", False),
        ("kept@x.example", None, None, None, False),
    ]
    for is_first_run in (True, False):
        synced_df = prospect_sync(spark, landing.path, warehouse.root)
        assert collect_sorted_rows(synced_df, *columns) == [
            ("Bo@x.example", "01-01-1970", "Town", None, is_first_run),
            *existing_rows,
        ]
        assert parse_payloads(prospect_outbox(warehouse).read()) == [
            {"email": "bo@x.example", "prenom": None, "nom": None}
        ]
        queued_records = [
            record
            for batch in parse_payloads(PROSPECTS.handover(warehouse).read())
            for record in batch
        ]
        assert sorted(record["email"] for record in queued_records) == [
            "Bo@x.example",
            "ada@x.example",
        ]
        assert all(list(record) == list(PROSPECTS.cells) for record in queued_records)
    assert collect_sorted_rows(
        warehouse.table("unreadable_identity_users").read(), "body"
    ) == [('{"email":',)]


def test_notes_edited_between_runs_are_preserved(spark, landing, warehouse):
    landing.add_records("sync", "Prospects", [(1, STORED_ADA)])
    landing.add_objects("identity_user", [ADA])
    prospect_sync(spark, landing.path, warehouse.root)
    landing.add_records("sync", "Prospects", [(1, STORED_ADA | {"notes": "signed"})])
    prospect_sync(spark, landing.path, warehouse.root)
    assert collect_sorted_rows(
        warehouse.section("sync").table("prospects").read(), "structure", "notes"
    ) == [(None, "signed")]


def test_article_sync_upserts_only_selected_collection(spark, landing, warehouse):
    landing.add_objects(
        "help_category",
        [{"id": "c", "name": "Old"}, {"id": "c", "name": "Start"}],
        parent="faq",
    )
    landing.add_objects(
        "help_category", [{"id": "other", "name": "Hidden"}], parent="internal"
    )
    landing.add_objects(
        "help_article",
        [{"id": "1", "status": "published"}, {"id": "2"}, {"name": "no id"}],
        parent="c",
    )
    landing.add_objects(
        "help_article", [{"id": "1", "status": "draft"}], parent="other"
    )
    stored_articles = [
        {"article_id": "2", "published": True, "notes": "n"},
        {"article_id": "3", "category": "Kept"},
        {"notes": "x"},
    ]
    landing.add_records("sync", "Articles", enumerate(stored_articles))
    synced_df = help_articles_sync(
        spark, landing.path, warehouse.root, collection="faq"
    )
    assert collect_sorted_rows(
        synced_df, "article_id", "category", "published", "notes"
    ) == [
        ("1", "Start", True, None),
        ("2", "Start", False, "n"),
        ("3", "Kept", None, None),
    ]
    assert sum(map(len, parse_payloads(ARTICLES.handover(warehouse).read()))) == 2
    assert warehouse.table("unreadable_help_objects").read().count() == 1


def test_proposals_are_batched_without_truncation(spark, landing, warehouse):
    body = 'line "one"\n🌍 ' * 500
    landing.add(
        "platform_records",
        [{"id": i, "body": body if i == 0 else None} for i in range(2500)],
        client="north",
        kind="proposal",
    )
    landing.add(
        "platform_records", [{"client": "south", "kind": "proposal", "id": 9999}]
    )
    run_time = datetime(2025, 3, 9, 2, 30, 0, 5000)
    for _ in range(2):
        synced_df = proposal_sync(
            spark, landing.path, warehouse.root, tenant="north", run_time=run_time
        )
    batches = parse_payloads(PROPOSALS.handover(warehouse).read())
    assert (sum(map(len, batches)), max(map(len, batches))) == (2500, 200)
    assert {record["body"] for batch in batches for record in batch} == {body, None}
    assert set(collect_sorted_rows(synced_df, "imported_at")) == {(run_time,)}


def make_platform_record(
    name: str, version: str | None, minute: int = 0, second: int = 30, **status
) -> dict:
    return {
        "polled_at": datetime(2025, 10, 15, 1, minute, second),
        "metadata": {"namespace": "n", "name": name},
        "status": {"version": version, **status},
    }


def test_parses_image_names_and_versions(spark, landing):
    expected_by_image = {
        "a.example/b/app:1.2": ("app", "1.2"),
        "a.example:5000/app:1": ("a.example", "1"),
        "a.example/b/app": ("app", ""),
        "app:": ("app", ""),
        "": ("", ""),
        None: ("", ""),
    }
    landing.add(
        "deployments",
        [
            {"spec": {"image": image}, "status": {"version": ""}}
            for image in expected_by_image
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            deployment_flatten(spark, landing.path), "seq", "image", "version"
        )
    ] == list(expected_by_image.values())


def test_flatten_uses_last_ready_condition_and_defaults_missing_fields(spark, landing):
    conditions = [
        {"type": "Ready", "status": "True"},
        {"type": "Ready", "message": "m"},
        None,
        {"type": "ready", "status": "x"},
    ]
    landing.add("deployments", [{}, {"status": {"conditions": conditions}}])
    assert collect_sorted_rows(
        deployment_flatten(spark, landing.path).drop("seq", "polled_at")
    ) == [
        ("", "", "", "Unknown", "", "", "", ""),
        ("", "", "", "Unknown", "m", "", "", ""),
    ]


def test_inventory_sync_records_changes_notifies_and_retains_unpolled_platforms(
    spark, landing, warehouse
):
    stored_versions = {"same": " 1", "bumped": "1", "blank": None, "gone": "1"}
    landing.add_records(
        "sync",
        "Platforms",
        enumerate(
            {"namespace": "n", "name": k, "version": v, "notes": k}
            for k, v in stored_versions.items()
        ),
    )
    ready_conditions = [
        {
            "type": "Ready",
            "status": "True",
            "last_transition_time": "2025-10-01T23:30:00-05:00",
        }
    ]
    latest_poll = [
        make_platform_record("same\t", "1", 15),
        make_platform_record("bumped", "2", 15, conditions=ready_conditions),
        make_platform_record("blank", "1", 15),
        make_platform_record("fresh", None, 15),
    ]
    landing.add(
        "deployments", [*latest_poll, make_platform_record("earlier poll", "1")]
    )
    expected_messages = parse_payloads(version_changes(spark, landing.path))

    synced_df = platform_inventory_sync(spark, landing.path, warehouse.root)
    assert collect_sorted_rows(
        synced_df, "name", "last_update", "notes", "change_type"
    ) == [
        ("blank", date(2025, 10, 15), "blank", "new"),
        ("bumped", date(2025, 10, 2), "bumped", "updated"),
        ("fresh", date(2025, 10, 15), None, "new"),
        ("gone", None, "gone", None),
        ("same", date(2025, 10, 15), "same", None),
    ]
    assert (
        platform_inventory_sync(spark, landing.path, warehouse.root)
        .filter("change_type IS NOT NULL")
        .isEmpty()
    )
    assert parse_payloads(change_outbox(warehouse).read()) == expected_messages
    assert collect_sorted_rows(
        history_table(warehouse).read(), "name", "previous_version", "new_version"
    ) == [
        ("blank", "", "1"),
        ("bumped", "1", "2"),
        ("fresh", "", ""),
    ]


def test_unreadable_inventory_is_treated_as_empty(spark, landing):
    landing.add("deployments", [make_platform_record("app", "1")])
    Table(spark, f"{landing.path}/sheet_records.parquet").write(spark.range(1))
    assert collect_sorted_rows(
        platform_inventory_sync(spark, landing.path), "name", "change_type"
    ) == [("app", "new")]


def test_history_deduplicates_changes_per_minute_keeping_latest(
    spark, landing, warehouse
):
    landing.add_records(
        "sync", "Platforms", [(1, {"namespace": "n", "name": "app", "version": "1"})]
    )
    flapping_polls = [
        make_platform_record("app", version, second=second)
        | {"spec": {"host": str(second)}}
        for second, version in enumerate("12122")
    ]
    landing.add("deployments", flapping_polls)
    for _ in range(2):
        history_df = version_history(spark, landing.path, warehouse.root)
        assert collect_sorted_rows(
            history_df, "previous_version", "new_version", "host"
        ) == [("1", "2", "3"), ("2", "1", "2")]


def test_outage_ends_at_next_ready_poll(spark, landing):
    status_by_hour = {0: "True", 1: "False", 3: None, 4: "True", 5: "False"}
    polls = [
        {
            "polled_at": datetime(2025, 1, 1, hour),
            "status": {"conditions": [{"type": "Ready", "status": status}]},
        }
        for hour, status in status_by_hour.items()
    ]
    landing.add("deployments", polls)
    outages_df = platform_outages(spark, landing.path).selectExpr(
        "hour(down_since)", "hour(recovered_at)", "polls"
    )
    assert collect_sorted_rows(outages_df) == [(1, 4, 2), (5, None, 1)]


def test_sync_orphans_returns_stored_keys_missing_from_source(spark, landing):
    landing.add_records("sync", "Prospects", [(1, STORED_ADA)])
    landing.add_records(
        "sync",
        "Articles",
        [(1, {"article_id": "a"}), (2, {"article_id": "a", "notes": "n"}), (3, {})],
    )
    landing.add_objects("identity_user", [ADA])
    orphans_df = sync_orphans(spark, landing.path)
    assert collect_sorted_rows(orphans_df, "table_id", "key", "notes") == [
        ("Articles", '{"article_id":"a"}', "n")
    ]
