"""Accounting: export invoices and refunds as monthly ledger files."""
