"""Readers for upstream data: landed Parquet files, raw API responses and tenant databases."""
