"""Lightweight models trained on the tables, each evaluated against a simple baseline."""
