"""Compute SimHash fingerprints for a corpus and group near-duplicate documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.block_tables import build_block_tables
from skytables.llm.inputs import repartition_if_small
from skytables.llm.keys import assign_document_keys
from skytables.llm.simhash import estimate_cosine_similarity, simhash
from skytables.plans.scratch import materialize


def fingerprint_documents(
    docs: DataFrame,
    *,
    bits: int = 128,
    radius: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, SimHash ``fingerprint`` and near-duplicate ``group_id``.

    Documents within Hamming distance ``radius`` are linked, and ``group_id`` is the smallest id in each
    connected component. Every input row is returned, including rows with null or duplicate ids. Null texts and
    texts without words share a fingerprint, so they form one group. Other columns are ignored, and empty input
    produces no rows.
    """
    keyed = assign_document_keys(docs, id_col, text_col)
    fingerprints = repartition_if_small(keyed.rows.select("key", "text")).select(
        "key", simhash("text", bits=bits).alias("fingerprint")
    )
    return keyed.with_ids(
        with_group_ids(fingerprints, radius), "key", "group_id"
    ).withColumnRenamed("key", id_col)


def with_group_ids(df: DataFrame, radius: int = 7) -> DataFrame:
    """Materialize ``df`` and add or replace ``group_id``. Requires a ``fingerprint`` and a unique integer ``key``."""
    materialized = materialize(df.drop("group_id"))
    return materialized.join(
        build_block_tables(materialized, radius=radius, id_col="key")
        .groups()
        .toDF("key", "group_id"),
        "key",
    )


def with_similarity(df: DataFrame, references: Mapping[str, Column]) -> DataFrame:
    """Add each reference as ``<name>_fingerprint``, and its similarity to ``fingerprint`` as ``near_<name>``."""
    df = df.withColumns(
        {f"{name}_fingerprint": fingerprint for name, fingerprint in references.items()}
    )
    row_fingerprint = F.col("fingerprint")
    return df.withColumns(
        {
            f"near_{name}": estimate_cosine_similarity(
                row_fingerprint, F.col(f"{name}_fingerprint")
            )
            for name in references
        }
    )
