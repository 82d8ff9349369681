"""Jobs that train a match probability model and score candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.jobs.common import OVERWRITE_MODE, JobResult, finalize_job
from skytables.models.match_probability import MatchModel, build_candidate_pairs, train
from skytables.sources import files
from skytables.sources.tables import write_table


def train_match_model(
    sources: DataFrame, detections: DataFrame, labels: DataFrame, output: str
) -> JobResult:
    """Train a model, save it to ``model.json``, write all scored candidates to ``scored`` and report holdout metrics."""
    pairs = build_candidate_pairs(sources, detections)
    model, report = train(pairs, labels)
    model.save(sources.sparkSession, files.join(output, "model.json"))
    return finalize_job(
        output,
        write_table(model.score(pairs), files.join(output, "scored"), OVERWRITE_MODE),
        **report,
    )


def score_close_pairs(
    sources: DataFrame, detections: DataFrame, model_path: str, output: str
) -> JobResult:
    """Score all candidate pairs with a previously trained model and write them to ``scored``."""
    scored_df = MatchModel.load(sources.sparkSession, model_path).score(
        build_candidate_pairs(sources, detections)
    )
    return finalize_job(
        output,
        write_table(scored_df, files.join(output, "scored"), OVERWRITE_MODE),
        model=model_path,
    )
