"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns its main result. Jobs that publish
tables also take an ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``.

Each ``*_sql`` module is an unoptimized DuckDB SQL reference implementation of the corresponding
job module. The tests compare their results.
"""
