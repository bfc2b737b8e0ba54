"""Inspect and read inbound CSV and JSON files, and merge them into tables."""
