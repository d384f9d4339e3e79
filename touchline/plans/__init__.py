"""Batch jobs over the football tables.

Each job takes a SparkSession and the root directory of the raw tables, and returns a DataFrame.
The ``<area>_sql`` modules hold equivalent DuckDB queries that the tests use as a reference.
"""
