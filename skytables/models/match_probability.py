"""Logistic regression model of the probability that a candidate pair is a true match, trained on labelled pairs."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from skytables.functions import sphere
from skytables.functions.sphere import ARCSEC, ARCSEC_PER_DEG
from skytables.operators.counterparts import detection_pairs
from skytables.operators.proximity import select_positions
from skytables.plans.scratch import materialize
from skytables.plans.skew import lookup_join
from skytables.plans.stages import add_columns, aliased_columns
from skytables.plans.tasks import run_concurrently
from skytables.sources import files

SEARCH_RADIUS_DEG = 2 * ARCSEC

# Missing measurements are imputed with a default and flagged by an indicator feature.
FEATURE_EXPRESSIONS = {
    "log_sep": "ln(sep_arcsec + 0.05D)",
    "sep": "sep_arcsec",
    "log_sigmas": "ln(1D + sep_arcsec / coalesce(err_arcsec, 0.05D))",
    "no_error": "double(err_arcsec IS NULL)",
    "colour": "coalesce(colour, 0D)",
    "colour_squared": "pow(coalesce(colour, 0D), 2D)",
    "no_colour": "double(colour IS NULL)",
    "log_rivals": "ln(n_near_sources)",
    "behind_nearest": "ln((sep_arcsec + 0.05D) / (nearest_arcsec + 0.05D))",
}
FEATURE_SETS = (list(FEATURE_EXPRESSIONS), ["log_sep"])

_MAX_COLOUR = 10
_HOLDOUT_MODULUS = 5
_SCORE_BINS_PER_UNIT = 1000


@dataclass(frozen=True)
class MatchModel:
    """A linear model of the log odds, serialised as JSON and evaluated as a plain SQL expression."""

    intercept: float
    weights: dict[str, float]

    @property
    def log_odds(self) -> str:
        """SQL expression for the log odds over the columns of :func:`build_candidate_pairs`."""
        terms = (
            f"{sphere.double(weight)} * {FEATURE_EXPRESSIONS[name]}"
            for name, weight in self.weights.items()
        )
        return f"least(30D, greatest(-30D, {' + '.join([sphere.double(self.intercept), *terms])}))"

    def score(self, pairs: DataFrame) -> DataFrame:
        """Return the ids, ``sep_arcsec`` and match ``probability`` of each pair from :func:`build_candidate_pairs`."""
        return pairs.selectExpr(
            "source_id",
            "detection_id",
            "sep_arcsec",
            f"1D / (1D + exp(-{self.log_odds})) AS probability",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MatchModel:
        """Load a model from a JSON file."""
        saved = files.read_json(spark, path)
        if saved is None:
            raise FileNotFoundError(f"there is no model at {path}")
        return cls(**saved)


def build_candidate_pairs(
    sources: DataFrame, detections: DataFrame, radius_deg: float = SEARCH_RADIUS_DEG
) -> DataFrame:
    """Return all pairs within the radius, with their measurements and per-detection statistics on nearby sources."""
    pairs = detection_pairs(
        select_positions(sources, "source_id", "err_deg", "mag"),
        detections,
        radius_deg,
        "err_deg",
        "mag",
    )
    error = f"hypot(a_err_deg, b_err_deg) * {ARCSEC_PER_DEG}D"
    colour = "b_mag - a_mag"
    has_errors = f"a_err_deg > 0D AND b_err_deg > 0D AND {sphere.is_finite(error)}"
    measurements = pairs.selectExpr(
        "source_id",
        "detection_id",
        f"sep_deg * {ARCSEC_PER_DEG}D AS sep_arcsec",
        f"if({has_errors}, greatest({error}, 0.001D), NULL) AS err_arcsec",
        f"if(abs({colour}) < {_MAX_COLOUR}D, {colour}, NULL) AS colour",
    )
    measurements = materialize(measurements)
    detection_stats = measurements.groupBy("detection_id").agg(
        *aliased_columns(n_near_sources="count(*)", nearest_arcsec="min(sep_arcsec)")
    )
    return lookup_join(measurements, detection_stats, ["detection_id"], "left")


def train(pairs: DataFrame, labelled_pairs: DataFrame) -> tuple[MatchModel, dict]:
    """Fit a model on all labelled rows of ``pairs`` and return it with an evaluation report.

    All labels are used, including conflicting ones. The entry of ``FEATURE_SETS`` with the highest training AUC is
    selected, so even with very few labels the model is no worse than the separation-only baseline. The report has
    metrics on ``all_labels``, and on a ``held_out`` fifth of the sources for a model refitted without them.
    """
    labels = labelled_pairs.filter("same_object IS NOT NULL").selectExpr(
        "source_id", "detection_id", "double(same_object) AS label"
    )
    examples = lookup_join(labels, pairs, ["source_id", "detection_id"])
    examples = materialize(
        add_columns(
            examples, held_out=f"pmod(xxhash64(source_id), {_HOLDOUT_MODULUS}) = 0"
        )
    )

    def fit_and_evaluate(features: list[str]) -> tuple[list[str], MatchModel, dict]:
        fitted = _fit(examples, features)
        return features, fitted, quality(fitted, examples)

    candidates = run_concurrently(
        pairs.sparkSession,
        *(partial(fit_and_evaluate, features) for features in FEATURE_SETS),
    )
    features, model, train_metrics = max(
        candidates, key=lambda candidate: candidate[2]["auc"] or 0
    )
    holdout_metrics = quality(
        _fit(examples.filter("NOT held_out"), features), examples.filter("held_out")
    )
    return model, {
        "features": list(model.weights),
        "all_labels": train_metrics,
        "held_out": holdout_metrics,
    }


def quality(model: MatchModel, examples: DataFrame) -> dict:
    """Compute the ROC AUC of the model and of the separation-only baseline from score histograms."""
    scores = f"stack(2, 'auc', {model.log_odds}, 'closeness_auc', -{FEATURE_EXPRESSIONS['log_sep']}) AS (measure, score)"
    bins = examples.selectExpr("label", scores).groupBy(
        "measure", *aliased_columns(bin=f"floor(score * {_SCORE_BINS_PER_UNIT})")
    )
    histogram = sorted(
        bins.agg(
            *aliased_columns(
                n_true="count_if(label = 1)", n_false="count_if(label = 0)"
            )
        ).collect()
    )
    report = {
        "n_labels": sum(
            row.n_true + row.n_false for row in histogram if row.measure == "auc"
        )
    }
    for metric in ("auc", "closeness_auc"):
        positives, negatives = (
            np.array(
                [row[2:] for row in histogram if row.measure == metric], dtype=float
            )
            .reshape(-1, 2)
            .T
        )
        n_comparisons = positives.sum() * negatives.sum()
        report[metric] = (
            float(positives @ (negatives.cumsum() - negatives / 2) / n_comparisons)
            if n_comparisons
            else None
        )
    return report


def _fit(examples: DataFrame, features: list[str]) -> MatchModel:
    n_true, n_false = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if n_true == 0 or n_false == 0:
        return MatchModel(math.log((n_true + 0.01) / (n_false + 0.01)), {})
    features_df = examples.select(
        "label",
        *aliased_columns(**{name: FEATURE_EXPRESSIONS[name] for name in features}),
    )
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        features_df
    )
    # With so few features, reweighted least squares needs far fewer passes than a gradient method.
    fitted = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, tol=1e-2
    ).fit(vectors)
    return MatchModel(
        fitted.intercept, dict(zip(features, fitted.coefficients.toArray().tolist()))
    )
