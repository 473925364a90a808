"""Spark jobs, organised as one package per domain.

The jobs in each package take DataFrames, layers or paths. ``queries`` binds them to the input tables in a data
directory as functions of ``(spark, data_dir)``, and ``sql`` provides independent DuckDB reference queries that
the tests compare against.
"""
