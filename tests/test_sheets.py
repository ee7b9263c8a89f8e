"""Tests for type casting, dumps and integrity checks of spreadsheet documents."""

from datetime import date, datetime

import pytest

from civiclake.errors import DataQualityError
from civiclake.plans.sheets import integrity
from civiclake.plans.sheets.dump import (
    dump_document,
    sheet_dump_document,
    sheet_dump_selected,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def document(landing):
    landing.add_objects(
        "sheet_tables",
        [{"tables": ["People", {"name": "Idle (2)"}, "_grist_Views"]}],
        parent="club",
    )
    landing.declare_columns(
        "club",
        "People",
        {"boss": "Ref:People", "friends": "RefList:People", "photo": "Blob"},
    )
    people = [
        (1, {"boss": 0, "friends": ["L", 2, "0", None, 9, "n/a"]}),
        (2, {"boss": "9"}),
        (2, {"boss": 1}),
    ]
    landing.add_records("club", "People", people)
    return landing


def test_casts_cells_to_column_types_and_invalid_values_to_null(spark, landing):
    cases = {
        "Text": ({"a": [1, "é"]}, '{"a":[1,"é"]}'),
        "Choice": (True, "true"),
        "Numeric": (3, 3.0),
        "Int": (-4, -4),
        "Bool": (False, False),
        "Date": (-0.5, date(1969, 12, 31)),
        "DateTime:Asia/Tokyo": (86400.25, datetime(1970, 1, 2, 0, 0, 0, 250000)),
        "Ref:T": ("007", 7),
        "ChoiceList": (["any", "L", 1, None], ["L", "1", None]),
        "RefList:T": (["L", 0, "2", "x"], [0, 2, None]),
    }
    landing.declare_columns("d", "T", {"id": "Int", **{name: name for name in cases}})
    valid_cells = {"id": 99, **{name: cell for name, (cell, _) in cases.items()}}
    invalid_cells = dict.fromkeys(list(cases)[2:], "12,5") | {"Int": 4.0}
    # The third record is synthetic, deliberately truncated JSON.
    landing.add_records(
        "d", "T", [(1, valid_cells), (2, invalid_cells), (3, '{"Int":'), (4, None)]
    )
    (df,) = dump_document(spark, landing.path, None, "d", tables=["T"]).tables.values()
    assert df.columns == ["id", *cases]
    assert collect_sorted_rows(df) == [
        (1, *[expected for _, expected in cases.values()])
    ] + [(n, *[None] * 10) for n in (2, 3, 4)]


def test_dump_writes_link_tables_empty_tables_and_reports(spark, document, warehouse):
    summary_df = sheet_dump_document(
        spark,
        document.path,
        warehouse.root,
        document="club",
        prefix="c",
        explode=["People.friends"],
    )
    assert collect_sorted_rows(summary_df) == [
        ("c_idle_2", ["id"], 0, 0, 0),
        ("c_people", ["boss", "friends", "id"], 3, 1, 1),
        ("c_people_exploded_by_friends", ["source", "target_friends"], 3, 0, 1),
    ]
    doc_section = warehouse.section("sheets").section("club")
    assert doc_section.section("tables").table("c_idle_2").read().dtypes == [
        ("id", "bigint")
    ]
    assert collect_sorted_rows(
        doc_section.section("tables").table("c_people_exploded_by_friends").read()
    ) == [(1, None), (1, 2), (1, 9)]
    assert collect_sorted_rows(doc_section.table("dropped_columns").read()) == [
        ("c_people", "photo", "Blob")
    ]
    assert collect_sorted_rows(
        doc_section.table("violations").read(),
        "phase",
        "constraint_name",
        "value",
        "occurrences",
    ) == [
        (1, "pk_c_people_id", 2, 2),
        (2, "fk_c_people_boss", 9, 1),
        (2, "fk_c_people_exploded_by_friends_target_friends", 9, 1),
    ]


def test_stale_tables_are_dropped_only_by_full_dump_of_same_document(
    spark, document, warehouse
):
    own_tables, other_tables = (
        warehouse.section("sheets").section(name).section("tables")
        for name in ("club", "club_2")
    )
    own_tables.publish("club_gone", spark.range(1))
    other_tables.publish("club_2_people", spark.range(1))
    sheet_dump_selected(
        spark, document.path, warehouse.root, document="club", tables=["People"]
    )
    assert own_tables.names() == ["club_gone", "club_people"]
    sheet_dump_document(spark, document.path, warehouse.root, document="club")
    assert (own_tables.names(), other_tables.names()) == (
        ["club_idle_2", "club_people"],
        ["club_2_people"],
    )


def test_unreadable_metadata_does_not_drop_tables(spark, document, warehouse):
    sheet_dump_document(spark, document.path, warehouse.root, document="club")
    # Synthetic, deliberately truncated JSON.
    document.add_objects("sheet_tables", ['{"tables": ['], parent="club")
    for name in ("club", "unlisted"):
        assert (
            collect_sorted_rows(
                sheet_dump_document(spark, document.path, warehouse.root, document=name)
            )
            == []
        )
        assert collect_sorted_rows(
            warehouse.section("sheets").section(name).table("failures").read(), "doc_id"
        ) == [(name,)]
    assert warehouse.section("sheets").section("club").section("tables").names() == [
        "club_idle_2",
        "club_people",
    ]
    with pytest.raises(DataQualityError, match="missing or unreadable"):
        dump_document(spark, document.path, warehouse.root, "club", gate=True)


def test_dump_includes_requested_metadata_tables_and_skips_unknown_explode_columns(
    spark, document
):
    options = {
        "document": "club",
        "explode": ["People.typo", "Gone.friends"],
        "include_metadata": True,
    }
    summary_df = sheet_dump_document(spark, document.path, **options)
    assert collect_sorted_rows(summary_df, "table_name") == [
        ("club_grist_views",),
        ("club_idle_2",),
        ("club_people",),
    ]


def test_preserves_columns_that_differ_only_by_case(spark, landing):
    landing.declare_columns("d", "T", {"Nom": "Text", "nom": "Ref:T", "ID": "Int"})
    landing.add_records("d", "T", [(1, {"Nom": "Ada", "nom": 9, "ID": 5})])
    dump = dump_document(spark, landing.path, None, "d", tables=["T"])
    assert collect_sorted_rows(dump.tables["d_t"], "id", "ID", "Nom", "nom") == [
        (1, 5, "Ada", 9)
    ]
    assert collect_sorted_rows(dump.summary()) == [
        ("d_t", ["ID", "Nom", "id", "nom"], 1, 0, 1)
    ]


def test_serializes_object_in_text_cell_as_canonical_json(spark, landing):
    landing.declare_columns("club", "Notes", {"extra": "Any"})
    landing.add_records(
        "club", "Notes", [(1, '{"extra": "first", "extra": {"z": 2.0, "a": [1]}}')]
    )
    dump = dump_document(spark, landing.path, None, "club", tables=["Notes"])
    assert collect_sorted_rows(dump.tables["club_notes"]) == [(1, '{"a":[1],"z":2}')]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"document": "club", "explode": ["People.boss"]}, "not a list column"),
        ({"document": "club", "tables": ["a b", "A-B"]}, "would be stored as club_a_b"),
    ],
)
def test_dump_rejects_invalid_arguments_before_writing(
    spark, document, warehouse, arguments, complaint
):
    with pytest.raises(ValueError, match=complaint):
        dump_document(spark, document.path, warehouse.root, **arguments)
    assert warehouse.names() == []


def test_quality_gates_fail_on_violations(spark, document):
    with pytest.raises(DataQualityError, match="must be unique"):
        dump_document(spark, document.path, None, "club", gate=True)
    for check in (
        integrity.sheet_primary_key_violations,
        integrity.sheet_foreign_key_violations,
    ):
        with pytest.raises(DataQualityError):
            check(spark, document.path, gate=True)


def test_quality_gates_pass_on_valid_data(spark, landing):
    landing.declare_columns("d", "T", {"next": "Ref:T"})
    landing.add_records("d", "T", [(1, {"next": 1})])
    landing.add_records("other", "T", [(1, {"next": 5})])
    assert integrity.sheet_primary_key_violations(
        spark, landing.path, gate=True
    ).isEmpty()
    assert integrity.sheet_foreign_key_violations(
        spark, landing.path, gate=True
    ).isEmpty()


def test_quarantine_cascades_across_tables_and_keeps_valid_cycles(
    spark, landing, warehouse
):
    landing.declare_columns("d", "A", {"x": "Ref:A", "y": "Ref:B", "many": "RefList:A"})
    landing.declare_columns("d", "B", {"x": "Ref:A"})
    orphaned_records = [
        (1, {"x": 99}),
        (2, {"x": 1}),
        (3, {"x": 2, "y": 1}),
        (4, {"x": 3, "y": 2}),
    ]
    valid_records = [
        (5, {"x": 6}),
        (6, {"x": 5, "many": ["L", 99]}),
        (7, {"x": 99}),
        (7, {"x": "0"}),
    ]
    landing.add_records("d", "A", orphaned_records + valid_records)
    landing.add_records("d", "B", [(1, {"x": "4"}), (2, {"x": 1})])
    quarantined_df = integrity.sheet_cascade_quarantine(
        spark, landing.path, warehouse.root
    )
    assert [row[1:] for row in collect_sorted_rows(quarantined_df)] == [
        ("A", 1, 1),
        ("A", 2, 2),
        ("A", 3, 3),
        ("A", 4, 3),
        ("B", 1, 4),
        ("B", 2, 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.root}/checked_records/status=remaining"),
        "record_id",
    ) == [
        (5,),
        (6,),
        (7,),
    ]
