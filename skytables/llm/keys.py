"""Assign unique surrogate keys to documents.

Operators that combine results across shuffles need an integer key that identifies exactly one row. Source ids
may be null, duplicated or non-numeric, and those rows must still be processed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skytables.plans.numbering import with_row_number
from skytables.plans.scratch import materialize
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, quoted


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents with unique keys. ``rows`` has ``key``, ``id``, ``text`` and a ``row`` struct of the input columns."""

    rows: DataFrame
    keys_are_ids: bool

    def with_ids(self, results: DataFrame, *key_cols: str) -> DataFrame:
        """Replace the keys in the ``key_cols`` of ``results`` with the original document ids."""
        if self.keys_are_ids:
            return results
        for key_col in key_cols:
            joined = lookup_join(
                materialize(results),
                self.rows.select("key", "id").toDF(key_col, "_id"),
                [key_col],
            )
            results = joined.withColumn(key_col, F.col("_id")).select(
                *map(quoted, results.columns)
            )
        return results

    def without(self, keys: DataFrame) -> DataFrame:
        """Anti-join the documents against the single-column ``keys`` and return their original columns."""
        return self.rows.join(materialize(keys.toDF("key")), "key", "left_anti").select(
            "row.*"
        )


def assign_document_keys(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> KeyedDocuments:
    """Assign each row a unique, deterministic integer key, in ascending id order with nulls last.

    If the ids are already unique, non-null integers, they are used as keys; checking this scans only the id
    column. Otherwise the rows are sorted, numbered and materialized.
    """
    doc_id = F.col(quoted(id_col)).alias("id")
    text = F.col(quoted(text_col)).cast("string").alias("text")
    rows = docs.select(doc_id, text, F.struct("*").alias("row"))
    invalid_ids = rows.groupBy("id").count().filter("id IS NULL OR count > 1")
    if isinstance(rows.schema["id"].dataType, IntegralType) and invalid_ids.isEmpty():
        return KeyedDocuments(add_columns(rows, key="bigint(id)"), keys_are_ids=True)

    with_sort_keys = add_columns(
        rows.drop("text"), lacks_id="id IS NULL", tie="xxhash64(string(row))"
    )
    numbered = materialize(
        with_row_number(with_sort_keys, ["lacks_id", "id", "tie"], "key").drop(
            "lacks_id", "tie"
        )
    )
    return KeyedDocuments(
        numbered.withColumn("text", F.col("row")[text_col].cast("string")),
        keys_are_ids=False,
    )
