"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL that the tests use as a reference.
"""
