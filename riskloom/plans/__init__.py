"""Predefined queries over a directory containing the standard tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Each query module has a matching
``*_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
