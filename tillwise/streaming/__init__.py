"""Structured Streaming jobs.

Each job stores its checkpoint and tables under ``out_dir`` and resumes from that checkpoint on restart.
By default a job processes all available data, stops and returns its stored result. With
``interval`` (such as "1 minute") it keeps running. ``files_per_batch`` limits the size of a micro-batch.
Recency and due dates are evaluated relative to ``as_of``, which is fixed for the duration of a run.
Each ``_sql`` module holds DuckDB reference queries that tests compare with the matching module's final results.
"""
