"""Jobs that ingest the raw CSV files of a release."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytables.functions.healpix import INDEX_ORDER, check_orders
from skytables.jobs.common import (
    OVERWRITE_MODE,
    JobResult,
    Report,
    finalize_job,
    ingest_csv,
)
from skytables.operators.index import index_catalog
from skytables.plans.stages import aliased_columns
from skytables.plans.tasks import run_concurrently
from skytables.sources import files
from skytables.sources.indexed_text import read_indexed_text, write_indexed_text
from skytables.sources.lines import (
    get_invalid_lines,
    get_provenance_columns,
    materialize_parsed_lines,
)
from skytables.sources.raw_csv import CsvLayout
from skytables.sources.tables import write_table


@dataclass(frozen=True)
class RawRelease:
    """Location and layout of a sky survey's CSV files."""

    survey: str
    path: str
    layout: CsvLayout


def union_surveys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union survey tables by column name and add a ``survey`` column. Missing columns are filled with nulls."""
    labelled_dfs = (
        df.select(F.lit(name).alias("survey"), "*") for name, df in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def index_raw_catalogs(
    spark: SparkSession,
    releases: list[RawRelease],
    output: str,
    order: int = INDEX_ORDER,
    unit: str = "radians",
    strict: bool = False,
) -> JobResult:
    """Write each release as indexed text under ``indexed/<survey>``, without a shuffle."""

    def index_release(release: RawRelease) -> tuple[DataFrame, Report]:
        valid_df, line_counts = ingest_csv(
            spark, release.path, release.layout, output, release.survey, strict
        )
        indexed_path = files.join(output, "indexed", release.survey)
        write_indexed_text(
            index_catalog(valid_df, order), indexed_path, unit, OVERWRITE_MODE, order
        )
        return (
            read_indexed_text(spark, indexed_path, unit, order, strict=False),
            line_counts,
        )

    check_orders(order)
    surveys = [release.survey for release in releases]
    if len(set(surveys)) != len(surveys):
        raise ValueError(f"each release needs a name of its own, got {surveys}")
    indexed_dfs, line_counts = zip(
        *run_concurrently(
            spark, *(partial(index_release, release) for release in releases)
        )
    )
    return finalize_job(
        output,
        union_surveys(dict(zip(surveys, indexed_dfs))),
        lines=dict(zip(surveys, line_counts)),
    )


def validate_lines(parsed_df: DataFrame, output: str) -> JobResult:
    """Write invalid lines to ``quarantine`` and per-file ``n_good`` and ``n_bad`` counts to ``file_counts``."""
    provenance_columns = get_provenance_columns(parsed_df)
    parsed_df = materialize_parsed_lines(
        parsed_df.select(*provenance_columns, "raw_line", "reason")
    )
    grouped_by_file = parsed_df.groupBy(
        *(name for name in provenance_columns if name != "line_id")
    )
    counts = grouped_by_file.agg(
        *aliased_columns(n_good="count_if(reason IS NULL)", n_bad="count(reason)")
    )
    quarantine_df, counts = run_concurrently(
        parsed_df.sparkSession,
        lambda: write_table(
            get_invalid_lines(parsed_df),
            files.join(output, "quarantine"),
            OVERWRITE_MODE,
        ),
        lambda: write_table(counts, files.join(output, "file_counts"), OVERWRITE_MODE),
    )
    totals = counts.agg(
        *aliased_columns(
            n_files="count(*)",
            n_good="coalesce(sum(n_good), 0)",
            n_bad="coalesce(sum(n_bad), 0)",
        )
    )
    return finalize_job(output, quarantine_df, **totals.first().asDict())
