"""Batch jobs: each reads tables from ``data_dir``, applies operators and returns a DataFrame.

Jobs that write files also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB reference queries for the jobs with
exact results, and the tests compare job output against them.
"""
