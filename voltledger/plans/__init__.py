"""Predefined queries over a directory of Parquet extracts.

Each query takes ``(spark, data_dir)``, applies operators and jobs to the extracts and returns a
DataFrame. Queries that write tables use a new scratch directory. Each module has a matching
``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
