"""Build a training mix: filter out toxic, low-quality, near-duplicate and contaminated documents, then reweight the sources.

Each stage takes the session, the previous stage's output, and the corpus directory, which contains the
labelled examples and the benchmark. Extra columns pass through. Each row is treated as a separate document
and evaluated on its full text, even if its id is null or duplicated. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytables.llm import corpus
from skytables.llm.decontamination import find_contaminated_passages
from skytables.llm.inputs import repartition_if_small
from skytables.llm.jaccard_join import jaccard_join
from skytables.llm.keys import assign_document_keys
from skytables.llm.mixing import word_count
from skytables.llm.positional_index import build_index
from skytables.plans.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier. Null and empty texts are kept."""
    return repartition_if_small(docs).filter(
        corpus.train_toxicity_model(spark, sf_dir).score("text") < corpus.MIN_TOXICITY
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null and empty texts are always dropped."""
    return repartition_if_small(docs).filter(
        corpus.train_quality_model(spark, sf_dir).score("text") >= corpus.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each cluster's smallest id (nulls last).

    Exact duplicate rows are deduplicated too. Texts that are null or have no words never match and are kept.
    """
    keyed_docs = assign_document_keys(docs)
    components = jaccard_join(
        keyed_docs.rows, shingle_words=5, threshold=0.8, id_col="key"
    ).components()
    return keyed_docs.without(components.filter("key != component_id").select("key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item. Null and empty texts are kept."""
    keyed_docs = assign_document_keys(docs)
    passages = find_contaminated_passages(
        build_index(keyed_docs.rows, id_col="key"),
        corpus.load(spark, sf_dir, "benchmark"),
        window=10,
    )
    return keyed_docs.without(passages.select("id").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, returning one row per copy, numbered by ``copy_no``.

    Null is treated as a separate source, and texts with no words are dropped. Input columns that collide with
    the mix columns, such as ``size`` and ``copies``, are overwritten.
    """
    return corpus.build_mix_plan(docs, word_count("text")).mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = corpus.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
