"""Invoice export eligibility rules and the transformation of invoice lines into ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import parse_date
from civiclake.sources.landing import read_source

# Accounting system codes: the sales document types with their ledger labels,
# the payment states that block export, and the sales journal.
SALES_DOCUMENTS = {"out_invoice": "Facture", "out_refund": "Avoir"}
NON_EXPORTABLE_STATES = ("draft", "blocked", "cancel")
JOURNAL = "VTE"
# Accounts receivable. Their lines are labelled with the customer instead of the account.
CUSTOMER_ACCOUNT_PREFIX = "411"
# Suffix that the accounting system appends to the name of a duplicated account.
COPY_MARKER_PATTERN = r"\p{IsWhite_Space}*\(copie\)"

IS_SALE = f"move_type IN {tuple(SALES_DOCUMENTS)}"
HAS_NON_EXPORTABLE_STATE = f"coalesce(status_in_payment, '') IN {NON_EXPORTABLE_STATES}"

# The first matching reason to skip an invoice, or null if it is eligible. Invoice lines are not checked here.
_SKIP_REASON = f"""
    CASE
        WHEN NOT {IS_SALE} THEN 'other_type'
        WHEN is_csv_generated THEN 'already_exported'
        WHEN {HAS_NON_EXPORTABLE_STATE} THEN 'held'
        WHEN partner_id.name IS NULL THEN 'no_partner'
        WHEN issued_on IS NULL THEN 'bad_date'
    END
"""


def with_export_eligibility(invoices: DataFrame) -> DataFrame:
    """Add ``issued_on`` (the parsed invoice date) and ``obstacle`` (the skip reason, or null if eligible)."""
    return invoices.withColumn(
        "issued_on", parse_date(F.col("invoice_date"))
    ).withColumn("obstacle", F.expr(_SKIP_REASON))


def read_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the invoice lines, adding the ``account`` name and the amounts in integer cents."""
    return read_source(spark, source_dir, "invoice_lines").selectExpr(
        "id AS line_id",
        "account_id.name AS account",
        "debit",
        "credit",
        *[
            f"coalesce(bigint(round({side} * 100)), 0) AS {side}_cents"
            for side in ("debit", "credit")
        ],
    )


def entries(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Join invoices to their lines, clean the ``account`` name and extract its ``code``.

    Unmatched line ids and lines without an account are dropped.
    """
    account = F.col("account")
    cleaned_account = F.when(
        account.contains("("), F.regexp_replace(account, COPY_MARKER_PATTERN, "")
    ).otherwise(account)
    return (
        invoices.withColumn("line_id", F.explode("line_ids"))
        .join(lines.filter("account IS NOT NULL"), "line_id")
        .withColumn("account", cleaned_account)
        .withColumn("code", F.substring_index("account", " ", 1))
    )


def ledger_rows(checked_invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the ledger rows for eligible invoices (null ``obstacle``), each with its ``invoice_id``."""
    when_clauses = " ".join(
        f"WHEN '{move_type}' THEN '{label}'"
        for move_type, label in SALES_DOCUMENTS.items()
    )
    account_label = "substr(account, instr(account, ' ') + 1)"
    return entries(checked_invoices.filter("obstacle IS NULL"), lines).selectExpr(
        "id AS invoice_id",
        "date_format(issued_on, 'yyyy-MM') AS year_month",
        f"'{JOURNAL}' AS journal",
        "date_format(issued_on, 'dd/MM/yyyy') AS date",
        "name AS n_piece",
        "code",
        f"if(startswith(account, '{CUSTOMER_ACCOUNT_PREFIX}'), partner_id.name, {account_label}) AS libelle_compte",
        f"CASE move_type {when_clauses} END || ' - ' || partner_id.name AS libelle",
        "debit",
        "credit",
    )


def ledger_account_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each account's monthly totals and running balance, in cents, over all issued sales documents."""
    issued_invoices = with_export_eligibility(
        read_source(spark, source_dir, "invoices")
    ).filter(f"{IS_SALE} AND NOT {HAS_NON_EXPORTABLE_STATE} AND issued_on IS NOT NULL")
    balance_expr = (
        "sum(debit_cents - credit_cents) OVER (PARTITION BY code ORDER BY year_month)"
    )
    return (
        entries(issued_invoices, read_invoice_lines(spark, source_dir))
        .groupBy("code", F.expr("left(invoice_date, 7) AS year_month"))
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("sum(debit_cents) AS debit_cents"),
            F.expr("sum(credit_cents) AS credit_cents"),
        )
        .withColumn("balance_cents", F.expr(balance_expr))
    )


def invoice_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales documents with no lines, duplicate or unmatched line ids, or unbalanced debits and credits."""
    lines = read_invoice_lines(spark, source_dir).selectExpr(
        "line_id", "if(account IS NULL, 0, debit_cents - credit_cents) AS cents"
    )
    return (
        read_source(spark, source_dir, "invoices")
        .filter(IS_SALE)
        .selectExpr("id", "array_compact(coalesce(line_ids, array())) AS listed")
        .selectExpr(
            "*", "bigint(size(listed) - size(array_distinct(listed))) AS repeated_lines"
        )
        .withColumn("line_id", F.explode_outer("listed"))
        .join(lines, "line_id", "left")
        .groupBy("id")
        .agg(
            F.expr("count(line_id) AS listed_lines"),
            F.expr("max(repeated_lines) AS repeated_lines"),
            F.expr("count(line_id) - count(cents) AS missing_lines"),
            F.expr("coalesce(sum(cents), 0) AS difference_cents"),
        )
        .filter(
            "listed_lines = 0 OR repeated_lines != 0 OR missing_lines != 0 OR difference_cents != 0"
        )
    )
