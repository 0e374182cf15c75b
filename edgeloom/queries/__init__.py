"""Predefined queries that run the library's jobs on a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new subdirectory of
the session's shared directory. Each module has a matching ``*_sql.py`` that defines its expected results in DuckDB SQL.
"""
