"""Predefined queries over a folder of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. A query that also publishes files
takes an optional ``output_dir``; without one it writes to a new folder in the shared scratch space.
The ``*_sql`` modules define the equivalent DuckDB SQL, which the tests compare against.
"""
