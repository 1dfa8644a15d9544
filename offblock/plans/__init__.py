"""Predefined queries over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that can be expressed in
plain SQL have a matching `*_SQL` constant with the DuckDB equivalent, used by the tests.
"""
