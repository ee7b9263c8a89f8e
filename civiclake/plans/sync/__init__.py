"""Sync tables in a shared spreadsheet and publish change notifications."""
