"""Standard tables of a corpus directory, and settings shared by the corpus queries and pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytables.llm.mixing import MixPlan, cycling_weights, plan_mix
from skytables.llm.quality_classifier import (
    CompressionClassifier,
    fit_quality_classifier,
)
from skytables.llm.toxicity import ToxicityModel, fit_toxicity
from skytables.sources import files

# Inclusive score thresholds for classifying a document as high quality or toxic.
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def in_fold(doc_id: Column, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. Null ids match no fold."""
    return (F.crc32(doc_id.cast("string")) % n_folds).eqNullSafe(fold)


def has_held_out_label() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from classifier training."""
    return in_fold(F.col("doc_id"), 5, 0)


def train_quality_model(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the corpus quality classifier on the labels that are not held out."""
    return fit_quality_classifier(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(~has_held_out_label()),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the corpus toxicity classifier. Non-toxic labels are used only to estimate the prior."""
    docs, labels = (
        load(spark, data_dir, name).filter(~has_held_out_label())
        for name in ("documents", "labels")
    )
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    return fit_toxicity(docs, labels.filter("toxic = 1"), prior)


def build_mix_plan(docs: DataFrame, size: Column) -> MixPlan:
    """Build the standard source mixing plan for ``docs``."""
    return plan_mix(
        docs,
        size,
        cycling_weights(SOURCE_WEIGHTS),
        total_share=MIX_SHARE,
        max_copies=MAX_COPIES,
    )
