"""Predefined queries over a Parquet snapshot. Each is a function of ``(spark, folder)``.

Each module has a ``*_sql`` counterpart with DuckDB SQL reference implementations, written for clarity
rather than scale. The tests compare the results of the two.
"""
