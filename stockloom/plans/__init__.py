"""Jobs and reports, organised by subject area.

Each subject package exports functions that take ``(spark, data_dir)`` and return a DataFrame. ``data_dir`` is a
warehouse or a directory of ``NAME.parquet`` tables. Functions that write tables also take a ``warehouse_dir``;
if it is omitted, they perform a dry run in scratch space.

Each package's ``sql`` module provides equivalent DuckDB SQL queries, and the tests compare the results.
"""
