"""Predefined reports over a directory of Parquet tables.

Every report is a function ``(spark, data_dir) -> DataFrame``. Where a report can be expressed in SQL, the
sibling ``*_sql`` module holds the equivalent DuckDB query and the tests compare the two results.
"""
