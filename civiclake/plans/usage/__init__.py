"""Language model usage: the month-partitioned call log and the daily aggregates derived from it."""
