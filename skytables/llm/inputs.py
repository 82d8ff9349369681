"""Normalize document tables to the schema that operators expect, and sample them deterministically."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.plans.scratch import materialize
from skytables.plans.sizing import estimated_bytes
from skytables.plans.stages import quoted

# Spark does not split a scan into partitions smaller than this.
_SMALLEST_SPLIT_BYTES = 4 * 1024**2

# Texts larger than this fraction of the sample's byte budget are considered last, and included only if they fit.
_LARGE_TEXT_SHARE = 1 / 16


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text``, so input columns cannot collide with an operator's internal columns."""
    return docs.select(
        F.col(quoted(id_col)).alias("id"),
        F.col(quoted(text_col)).cast("string").alias("text"),
    )


def deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Apply :func:`select_id_and_text` and deduplicate, for operators that combine results by id.

    Drops rows with a null id and keeps the lexicographically greatest text for each id. Texts are shuffled
    only if there are duplicate ids.
    """
    texts = select_id_and_text(docs, id_col, text_col).filter("id IS NOT NULL")
    if texts.groupBy("id").count().filter("count > 1").isEmpty():
        return texts
    return texts.groupBy("id").agg(F.max("text").alias("text"))


def repartition_if_small(texts: DataFrame) -> DataFrame:
    """Repartition a table that is too small for its scan to use every core. Larger tables are returned unchanged."""
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(texts)
    n_partitions = min(n_cores, 16 * n_bytes // _SMALLEST_SPLIT_BYTES)
    return (
        texts.repartition(n_partitions)
        if n_partitions > 1 and n_bytes < n_cores * _SMALLEST_SPLIT_BYTES
        else texts
    )


def sample_ids(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest ``id`` hashes, a uniform sample independent of partitioning."""
    return df.orderBy(F.xxhash64("id"), "id").limit(n_rows)


def sample_examples(
    texts: DataFrame, eligible: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample ``label`` and ``text`` for up to ``max_examples`` documents and ``max_bytes`` per label (0 and 1).

    ``eligible`` has ``id`` and ``label`` columns. Ids are sampled before any text is read, so the corpus is never
    shuffled. Empty texts are dropped, and texts are deduplicated per label. A text that exceeds the remaining
    byte budget is skipped without displacing others. Only hashes and sizes are collected to make the selection.
    """
    candidates = eligible.select("id", "label").join(
        texts.select("id"), "id", "left_semi"
    )
    negatives, positives = (
        sample_ids(candidates.filter(F.col("label") == label), max_examples)
        for label in (0, 1)
    )
    sampled = texts.join(F.broadcast(negatives.union(positives)), "id").filter(
        F.octet_length("text").between(1, max_bytes)
    )
    sampled = materialize(
        sampled.select("label", "text")
        .distinct()
        .withColumn("id", F.xxhash64("label", "text"))
    )
    sizes = sampled.select("id", "label", F.octet_length("text").alias("size"))
    negatives, positives = (
        sample_ids(sizes.filter(F.col("label") == label), max_examples)
        for label in (0, 1)
    )
    remaining_bytes = [max_bytes, max_bytes]
    selected_ids = []
    for example in sorted(
        negatives.union(positives).collect(),
        key=lambda row: (row.size > _LARGE_TEXT_SHARE * max_bytes, row.id),
    ):
        if example.size <= remaining_bytes[example.label]:
            remaining_bytes[example.label] -= example.size
            selected_ids.append(example.id)
    selected_ids_df = texts.sparkSession.createDataFrame(
        pa.table({"id": pa.array(selected_ids, pa.int64())})
    )
    return sampled.join(F.broadcast(selected_ids_df), "id", "left_semi").select(
        "label", "text"
    )
