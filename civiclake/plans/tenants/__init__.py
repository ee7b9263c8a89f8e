"""Queries over tenant platform data, each computed for all tenants in a single pass.

IDs are unique only within a tenant, so ``client`` is part of every join key, grouping key and window partition.
"""
