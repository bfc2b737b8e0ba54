"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

Each ``start_*`` function takes any streaming DataFrame and returns the running query. Late data is
always accepted, so no query uses a watermark.

Each ``stream_*`` job reads Parquet files from its source table or from ``incoming_dir``, up to
``files_per_batch`` per micro-batch. With a trigger interval ``every`` (such as ``"1 minute"``) it
runs indefinitely. Otherwise it processes the available data, stops and returns its table.
Restarting with the same source and ``output_dir`` resumes from the checkpoint. ``state_partitions``
sets the number of state store partitions. It is fixed on the first run and defaults to the
session's number of shuffle partitions.
"""
