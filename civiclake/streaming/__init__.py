"""Structured Streaming versions of the jobs that process data as it arrives.

Business-critical tables must include arbitrarily late data, so no watermark could ever expire state.
These streams therefore keep their state in partitioned tables alongside their output, and each
micro-batch updates them idempotently. Results are independent of restarts and micro-batch
boundaries. Only the monitors, which are based on arrival time, use Spark's state store.
"""
