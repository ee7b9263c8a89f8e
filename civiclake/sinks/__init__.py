"""Data sinks: plain Parquet tables on shared storage, relational databases, and outboxes for external services."""
