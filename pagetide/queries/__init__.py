"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use scratch
storage and return the data read back from it. Where a query can be expressed in SQL, the DuckDB
equivalent follows the function as ``<NAME>_SQL``, and the tests assert that the results match.
"""
