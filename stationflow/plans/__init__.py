"""Predefined pipelines over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Input tables are read-only. A plan that runs a job uses a new warehouse under ``spark.checkpoint.dir``, which exists
for the lifetime of the application. Each module has a ``*_sql`` counterpart with equivalent queries in plain DuckDB
SQL, and the tests check that both produce the same results.
"""
