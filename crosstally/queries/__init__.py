"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each query runs a job with fixed parameters and writes any output to a new scratch directory; call the job in
``crosstally.plans`` to choose the location. Where a query can be expressed in plain SQL, the adjacent ``*_SQL``
constant holds the DuckDB equivalent, and the tests compare the two results.
"""
