"""Predefined queries that run each job on a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new subfolder
of the session's shared folder. The ``*_sql`` modules contain the equivalent DuckDB SQL.
"""
