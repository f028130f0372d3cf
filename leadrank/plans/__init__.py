"""Runnable jobs, composed from sources, operators and models.

A job is a function that takes a session and an input, usually ``data_dir``, and returns a
DataFrame. Jobs that write tables also take ``output_dir``, which defaults to a new temporary
directory. The ``*_sql`` modules hold the DuckDB reference queries that the jobs are tested against.
"""
