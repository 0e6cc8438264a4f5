"""Built-in queries: functions that take ``(spark, data_dir)`` and read a folder of input tables.

Each ``*_SQL`` constant is an unoptimized DuckDB reference implementation of the query above it.
The tests check each query against its reference SQL.
"""
