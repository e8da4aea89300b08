"""Predefined queries over a directory containing the shop's Parquet tables.

Each query is a function of ``(spark, data_dir)``. Queries that can be expressed in plain SQL have a
reference statement named ``<NAME>_SQL`` (DuckDB dialect, time zone UTC), and the tests compare the
two results. Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""
