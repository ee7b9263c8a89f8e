"""DuckDB SQL equivalents of the accounting queries and jobs."""

_WITH_ENTRIES = r"""
WITH documents AS (
    SELECT *, move_type IN ('out_invoice', 'out_refund') AS is_sale,
           coalesce(status_in_payment IN ('draft', 'blocked', 'cancel'), false) AS is_held,
           CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(invoice_date AS DATE) END AS issued
    FROM invoices
), listed AS (
    SELECT d.*, l.id AS found_id, l.debit, l.credit,
           regexp_replace(l.account_id.name, '[\s\pZ\x0b\x85]*\(copie\)', '', 'g') AS account,
           round(ifnull(l.debit, 0) * 100)::BIGINT AS debit_cents,
           round(ifnull(l.credit, 0) * 100)::BIGINT AS credit_cents
    FROM (SELECT *, unnest(line_ids) AS line_id FROM documents) AS d LEFT JOIN invoice_lines AS l ON l.id = d.line_id
), entries AS (
    SELECT *, split_part(account, ' ', 1) AS code, strftime(issued, '%Y-%m') AS year_month FROM listed
    WHERE account IS NOT NULL AND is_sale AND NOT is_held AND issued IS NOT NULL
), exported AS (
    FROM entries WHERE is_csv_generated IS NOT TRUE AND partner_id.name IS NOT NULL
)"""

LEDGER_EXPORT = f"""{_WITH_ENTRIES}
SELECT year_month, 'VTE' AS journal, strftime(issued, '%d/%m/%Y') AS date, name AS n_piece, code,
       if(account LIKE '411%', partner_id.name, regexp_replace(account, '^[^ ]* ', '')) AS libelle_compte,
       if(move_type = 'out_invoice', 'Facture - ', 'Avoir - ') || partner_id.name AS libelle, debit, credit
FROM exported
"""

INVOICE_MARK_EXPORTED = f"""{_WITH_ENTRIES}
SELECT id,
       CASE WHEN NOT is_sale THEN 'other_type' WHEN is_csv_generated THEN 'already_exported' WHEN is_held THEN 'held'
            WHEN partner_id.name IS NULL THEN 'no_partner' WHEN issued IS NULL THEN 'bad_date'
            WHEN ledger_rows = 0 THEN 'no_lines' ELSE 'exported' END AS outcome,
       ledger_rows, ledger_rows > 0 OR is_csv_generated AS is_csv_generated
FROM (SELECT *, (SELECT count(*) FROM exported WHERE exported.id = documents.id) AS ledger_rows FROM documents)
"""

LEDGER_ACCOUNT_TOTALS = f"""{_WITH_ENTRIES}
SELECT code, year_month, count(*) AS entries, sum(debit_cents)::BIGINT AS debit_cents,
       sum(credit_cents)::BIGINT AS credit_cents, any_value(balance)::BIGINT AS balance_cents
FROM (SELECT *, sum(debit_cents - credit_cents) OVER (PARTITION BY code ORDER BY year_month) AS balance FROM entries)
GROUP BY code, year_month
"""

INVOICE_BALANCE_CHECK = f"""{_WITH_ENTRIES}
SELECT id, count(line_id) AS listed_lines, count(line_id) - count(DISTINCT line_id) AS repeated_lines,
       count(line_id) - count(found_id) AS missing_lines,
       coalesce(sum(debit_cents - credit_cents) FILTER (account IS NOT NULL), 0)::BIGINT AS difference_cents
FROM (SELECT id FROM documents WHERE is_sale) LEFT JOIN listed USING (id) GROUP BY id
HAVING listed_lines = 0 OR repeated_lines != 0 OR missing_lines != 0 OR difference_cents != 0
"""
