"""Predefined jobs that run on a directory of Parquet tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output
also take ``output_dir``, which defaults to a new directory in the shared workspace.
Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding jobs.
"""
