"""Spark analytics jobs and operators for a multi-tenant civic-participation service."""

__version__ = "0.1.0"
