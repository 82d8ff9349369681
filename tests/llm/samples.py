"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests import brute_force as brute

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

VERY_LONG_TEXT = " ".join(f"w{number * number % 9973}" for number in range(60_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Ünï côde stays one\x00 word 😀 İ",
    "x" * 50_000,
    "same line\nsame line\n\n\nsame line",
    "same line\nsame line\n\n\nsame line",
    "12 34 #$%",
    VERY_LONG_TEXT,
]

# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "id",
    "label",
    "size",
    "key",
    "score",
    "count",
    "row",
    "host",
    "part",
    "place",
    "a.b",
)


def extract_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    """Tokenize text into words using a regular expression."""
    return re.findall(pattern, (text or "").translate(_LOWER_CASE if lower else {}))


def extract_shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    """Return the set of ``width``-word shingles. Text with fewer words gives one shingle, or none if blank."""
    words = extract_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def generate_text(
    rng: np.random.Generator,
    n_words: int,
    alphabet: str = "aeioustnrl",
    n_distinct: int = 400,
) -> str:
    """Generate random words from ``alphabet``, with frequencies skewed towards the start of the vocabulary."""
    word_ids = (n_distinct * rng.random(n_words) ** 2).astype(int) * 37 + 11
    return " ".join(
        "".join(alphabet[int(digit) % len(alphabet)] for digit in str(word_id))
        for word_id in word_ids
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that test for name collisions with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, texts: Iterable[str | None], extra_rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a multi-partition DataFrame of ``texts`` (IDs from 0) and (ID, text) ``extra_rows``, with clashing columns."""
    df = brute.table(
        spark, "doc_id long, text string", [*enumerate(texts), *extra_rows]
    )
    return with_clashing_columns(df).repartition(3)


def query_dataframes(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run a DuckDB query against the given DataFrames and return its rows."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(sql).fetchall()
