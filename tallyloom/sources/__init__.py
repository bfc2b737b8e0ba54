"""Readers and writers: stored tables, CSV and JSON files, inbound files, literal rows and SQL."""
