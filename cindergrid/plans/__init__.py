"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that publish files also take ``out_dir``, which defaults to a scratch directory scoped to
the application's lifetime. Each ``*_sql`` module contains the DuckDB reference queries that the
tests use to verify the corresponding job module.
"""
