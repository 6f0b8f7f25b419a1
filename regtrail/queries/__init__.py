"""Predefined jobs and reports over a directory of input tables: ``query(spark, data_dir)``.

Each runs one library job on the tables in :mod:`regtrail.sources.tables` and returns a DataFrame.
Jobs that write output use a new directory under ``spark.checkpoint.dir``. Code lists are returned
as comma-separated strings. The ``*_sql`` modules define equivalent DuckDB SQL for the tests.
"""
