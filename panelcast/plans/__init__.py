"""Predefined jobs for the housing-market tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept an
``output`` path, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent DuckDB queries, where SQL can express
the result. The tests validate the jobs against those reference queries.
"""
