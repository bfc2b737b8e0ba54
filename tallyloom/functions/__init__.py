"""Column functions for text, numbers and dates, built from native Spark expressions."""
