"""Data quality jobs that audit and enforce declared table constraints."""
