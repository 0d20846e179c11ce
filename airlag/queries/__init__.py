"""Predefined queries over a folder of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also take an
``output_dir``, which defaults to a new folder under ``spark.airlag.resultsDir``. Queries expressible in SQL
are followed by the equivalent DuckDB statement, and the tests check that both return the same results.
"""
