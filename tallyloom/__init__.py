"""Spark jobs for common processing tasks on sales, subscription and personnel tables."""

__version__ = "0.1.0"
