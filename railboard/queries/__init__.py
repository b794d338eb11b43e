"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist tables or a
model write to a new directory under ``spark.checkpoint.dir`` and return the stored results.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as a test reference.
"""
