"""Structured Streaming jobs.

Each module has a ``start_*`` function that accepts any compatible stream, and a job taking
``(spark, data_dir, output_dir)`` that runs it over a table's available data and returns the result.
Rerunning a job with the same ``output_dir`` resumes from its checkpoint. The ``*_sql`` modules
contain equivalent DuckDB reference queries for the tests.
"""
