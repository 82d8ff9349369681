"""Spark SQL expression builders.

Each function takes column names or SQL strings and returns a SQL string, so the result can be used in
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql`` and always runs as generated JVM code. The exception is
:mod:`~skytables.functions.vectors`, which operates on NumPy arrays.
"""
