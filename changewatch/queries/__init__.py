"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a new
store in the cluster's shared directory, and return the results read back from it.

Where a query can be expressed in SQL, a matching ``NAME_SQL`` constant holds a reference
implementation in plain DuckDB SQL, written for clarity rather than scale. The tests compare the two.
"""
