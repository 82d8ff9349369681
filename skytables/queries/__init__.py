"""Predefined queries over a data directory that contains the standard tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries write any output
to a new directory under ``spark.checkpoint.dir``; the jobs in :mod:`skytables.jobs` take an output path.

Where a query can be expressed in plain SQL, a ``*_SQL`` constant follows it. This is a straightforward
DuckDB reference implementation, and the tests compare the two results.
"""
