"""Documents that are dumped on a schedule and their default settings, which a run can override."""

REVENUE = "ca"
ECO_CITIZENSHIP = "eco"

SELECTED_TABLES = {REVENUE: ("Clients", "Prestations")}
EXPLODED_COLUMNS = {ECO_CITIZENSHIP: ("Mobilite.Transport",)}

# Columns that downstream consumers depend on. Any that are missing from the sheet are filled with nulls.
REQUIRED_SCHEMAS = {
    (REVENUE, "Prestations"): """
        id bigint, label string, customer bigint, amount double, days bigint, billed boolean, starts_on date,
        signed_at timestamp_ntz, stage string, tags array<string>, partners array<bigint>, extra string
    """,
}
