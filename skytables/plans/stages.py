"""Helpers for building DataFrames from the SQL expressions in :mod:`skytables.functions`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to ``name`` until it is unique in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per ``name="SQL"`` argument, for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def add_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Append one column per ``name="SQL"`` argument."""
    return df.selectExpr(
        "*", *(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    )


def derive_columns(
    df: DataFrame, stages: Sequence[Mapping[str, str]], **results: str
) -> DataFrame:
    """Evaluate stages of temporary columns and append the ``results`` columns, computed once per row.

    Catalyst pushes filters and semi-joins below a projection by inlining its expressions, which
    expands a staged formula into thousands of terms. It does not inline the output of a generator,
    so the results pass through a one-row ``inline`` generator. Filters on other columns are still
    pushed down to the scan.
    """
    for stage in stages:
        df = add_columns(df, **stage)
    temp_cols = [name for stage in stages for name in stage]
    fields = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in results.items())
    passthrough_sql = f"* EXCEPT ({', '.join(temp_cols)})" if temp_cols else "*"
    return df.selectExpr(passthrough_sql, f"inline(array(struct({fields})))")


def explode_values_sql(values: Iterable[int]) -> str:
    """Return a SQL ``explode`` expression that repeats every row once per value."""
    return f"explode(array({', '.join(str(int(value)) for value in values)}))"


def create_values_df(
    spark: SparkSession, name: str, values: Iterable[int]
) -> DataFrame:
    """Create a DataFrame with one row per value, so that reports can include groups with a zero count."""
    return spark.sql(f"SELECT {explode_values_sql(values)} AS {quoted(name)}")
