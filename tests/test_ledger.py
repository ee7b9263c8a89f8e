"""Tests for the ledger export and invoice validation."""

import csv
from pathlib import Path

import pytest

from civiclake.plans.ledger.entries import invoice_balance_check, ledger_account_totals
from civiclake.plans.ledger.export import invoice_mark_exported, ledger_export
from civiclake.sinks.tables import Table
from civiclake.sources.landing import read_source
from tests.support import collect_sorted_rows

HEADER = [
    "Journal",
    "Date",
    "N piece",
    "Code",
    "Libelle Compte",
    "Libelle",
    "Debit",
    "Credit",
]
JANUARY, FEBRUARY = (
    f"2025-10-15_for_2025-0{month}_output_invoices.csv" for month in (1, 2)
)


@pytest.fixture
def bill(landing):
    accounts = {
        1: "411100 Clients (copie)\xa0(copie)",
        2: "706000",
        3: "445 TVA due (Copie)",
        4: None,
    }
    amounts = {
        1: (12_000_000.5, 0.0),
        2: (None, 0.125),
        3: (-0.125, None),
        4: (9.0, 0.0),
    }
    lines = [
        {
            "id": n,
            "account_id": {"name": name},
            "debit": amounts[n][0],
            "credit": amounts[n][1],
        }
        for n, name in accounts.items()
    ]
    landing.add("invoice_lines", lines)

    def add_invoices(*invoices: dict) -> None:
        defaults = {
            "move_type": "out_invoice",
            "partner_id": {"name": "Town"},
            "invoice_date": "2025-01-31",
            "line_ids": [2],
        }
        landing.add(
            "invoices",
            [{"name": f"N{invoice['id']}", **invoice} for invoice in invoices],
            **defaults,
        )

    return add_invoices


def read_exported_files(warehouse) -> dict[str, list[list[str]]]:
    contents = {}
    for path in Path(warehouse.path("ledger_files")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            contents[path.name] = list(csv.reader(file))
    return contents


def test_exports_one_file_per_month(spark, landing, warehouse, bill):
    bill(
        {"id": 1, "line_ids": [1, 2, 2, 4, 99, None]},
        {
            "id": 2,
            "move_type": "out_refund",
            "invoice_date": "2025-02-01",
            "line_ids": [3],
        },
    )
    assert ledger_export(spark, landing.path, warehouse.root).count() == 4
    revenue_row = [
        "VTE",
        "31/01/2025",
        "N1",
        "706000",
        "706000",
        "Facture - Town",
        "",
        "0.125",
    ]
    assert read_exported_files(warehouse) == {
        JANUARY: [
            HEADER,
            [
                "VTE",
                "31/01/2025",
                "N1",
                "411100",
                "Town",
                "Facture - Town",
                "12000000.5",
                "0.0",
            ],
            revenue_row,
            revenue_row,
        ],
        FEBRUARY: [
            HEADER,
            [
                "VTE",
                "01/02/2025",
                "N2",
                "445",
                "TVA due (Copie)",
                "Avoir - Town",
                "-0.125",
                "",
            ],
        ],
    }


def test_merges_part_files_into_one_monthly_file_with_single_header(
    spark, landing, warehouse, bill
):
    partner = {"name": 'é "a",\r\nb'}
    bill(
        *[
            {"id": invoice_id, "partner_id": partner, "line_ids": [1]}
            for invoice_id in range(60)
        ]
    )
    ledger_export(spark, landing.path, warehouse.root, rows_per_part=5)
    header, *lines = read_exported_files(warehouse)[JANUARY]
    assert header == HEADER
    assert sorted((line[2], line[4]) for line in lines) == sorted(
        (f"N{n}", partner["name"]) for n in range(60)
    )


def test_csv_preserves_special_characters_in_partner_names(
    spark, landing, warehouse, bill
):
    names = [
        "a, b",
        'say "x"',
        '"',
        " padded\t",
        "two\nlines",
        "dos\r\nlines",
        "mac\rlines",
        "back\\slash\\",
        "é🌍",
        "",
    ]
    bill(
        *[
            {"id": invoice_id, "partner_id": {"name": name}, "line_ids": [1]}
            for invoice_id, name in enumerate(names)
        ]
    )
    ledger_export(spark, landing.path, warehouse.root)
    assert [row[4] for row in read_exported_files(warehouse)[JANUARY][1:]] == names


def test_assigns_first_matching_outcome_to_each_invoice(
    spark, landing, warehouse, bill
):
    invoices_by_outcome = {
        "other_type": {"move_type": "entry", "is_csv_generated": True},
        "already_exported": {"is_csv_generated": True, "status_in_payment": "draft"},
        "held": {"status_in_payment": "cancel", "partner_id": None},
        "no_partner": {"partner_id": {"id": 1}, "invoice_date": None},
        "bad_date": {"invoice_date": "2025-02-30", "is_csv_generated": False},
        "no_lines": {"line_ids": [4, 99]},
        "exported": {"status_in_payment": None},
    }
    bill(
        *[
            {"id": invoice_id, **invoice}
            for invoice_id, invoice in enumerate(invoices_by_outcome.values())
        ]
    )
    expected_flags = list(enumerate([True, True, None, None, False, None, True]))
    assert collect_sorted_rows(
        invoice_mark_exported(spark, landing.path, warehouse.root), "id", "outcome"
    ) == list(enumerate(invoices_by_outcome))
    assert (
        collect_sorted_rows(
            warehouse.table("invoices").read(), "id", "is_csv_generated"
        )
        == expected_flags
    )

    ledger_export(spark, landing.path, warehouse.root)
    marked_df = warehouse.table("invoices").read()
    assert collect_sorted_rows(marked_df, "id", "is_csv_generated") == expected_flags
    assert collect_sorted_rows(
        marked_df.drop("is_csv_generated")
    ) == collect_sorted_rows(
        read_source(spark, landing.path, "invoices").drop("is_csv_generated")
    )
    assert collect_sorted_rows(
        warehouse.table("unexportable_invoices").read(), "obstacle"
    ) == [("bad_date",), ("no_partner",)]

    Table(spark, f"{landing.path}/invoices.parquet").write(marked_df)
    assert ledger_export(spark, landing.path).isEmpty()


def test_same_day_rerun_appends_only_new_invoices(spark, landing, warehouse, bill):
    bill({"id": 1})
    ledger_export(spark, landing.path, warehouse.root)
    assert ledger_export(spark, landing.path, warehouse.root).isEmpty()
    bill({"id": 2})
    assert collect_sorted_rows(
        ledger_export(spark, landing.path, warehouse.root), "n_piece"
    ) == [("N2",)]
    assert [row[2] for row in read_exported_files(warehouse)[JANUARY]] == [
        "N piece",
        "N1",
        "N2",
    ]


def test_failed_file_write_does_not_mark_invoices_exported(
    spark, landing, warehouse, bill
):
    bill({"id": 1})
    Path(warehouse.root).mkdir()
    Path(warehouse.path("ledger_files")).touch()
    with pytest.raises(Exception, match="ledger_files"):
        ledger_export(spark, landing.path, warehouse.root)
    assert not {"exported_invoices", "invoices"} & set(warehouse.names())


def test_rounds_half_cents_away_from_zero(spark, landing, bill):
    bill(
        {"id": 1, "line_ids": [2, 2, 3, 4, 99, None]},
        {"id": 2, "line_ids": None},
        {"id": 3, "invoice_date": "2025-03-01"},
    )
    assert collect_sorted_rows(invoice_balance_check(spark, landing.path)) == [
        (1, 5, 1, 1, -39),
        (2, 0, 0, 0, 0),
        (3, 1, 0, 0, -13),
    ]
    assert collect_sorted_rows(ledger_account_totals(spark, landing.path)) == [
        ("445", "2025-01", 1, -13, 0, -13),
        ("706000", "2025-01", 2, 0, 26, -26),
        ("706000", "2025-03", 1, 0, 13, -39),
    ]
