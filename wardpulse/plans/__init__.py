"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write output also take
``output_dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
