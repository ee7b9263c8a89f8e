"""Inventory and version history of the deployed platforms, built from cluster polls."""
