"""Batch jobs. Each takes a SparkSession and a data directory, reads its input tables and returns a DataFrame.

Jobs that write output accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the corresponding Spark jobs.
"""
