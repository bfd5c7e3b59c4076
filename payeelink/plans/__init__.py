"""Batch jobs.

Each job takes a Spark session and ``data`` (a directory of Parquet tables or ``catalog:<schema>``)
and returns its result. Jobs that persist data also take ``output``, which defaults to a new
directory under ``spark.checkpoint.dir``.

A job module's companion ``*_sql`` module provides brute-force reference implementations in plain
DuckDB SQL. The tests compare the results of the two.
"""
