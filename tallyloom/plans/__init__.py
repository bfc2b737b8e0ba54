"""Batch jobs by domain. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write also take ``output_dir``, the store for their tables, quarantined rows and exports.
If it is omitted, they write to a new store in the cluster's shared directory.
"""
