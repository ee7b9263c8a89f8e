"""Batch queries and jobs, with one package per domain.

A query has the signature ``name(spark, source_dir)`` and returns a DataFrame. A job also takes
``output_dir``, writes its tables there and returns its main result. Each package's ``duckdb_sql``
holds an independent SQL reference implementation that the tests compare results against.
"""
