"""Predefined queries over the site's tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame, where ``data_dir`` holds the
tables of :mod:`shelfmate.sources.tables`. A query that wraps a job runs it with the scratch
directory as its destination and returns the output.

Each topic has a companion ``<topic>_sql`` module with equivalent DuckDB SQL, used as a reference
implementation in the tests. The library itself never runs it.
"""
