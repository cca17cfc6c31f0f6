"""Predefined queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and never modify the
data directory. Each ``*_sql`` module holds the DuckDB reference queries used to test the matching module.
"""
