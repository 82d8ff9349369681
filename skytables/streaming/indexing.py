"""Streaming ingestion and spatial indexing of raw catalog lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.functions.healpix import INDEX_ORDER
from skytables.operators.index import degrade_catalog, with_pixel
from skytables.sources import files
from skytables.sources.lines import get_invalid_lines, get_valid_lines
from skytables.sources.raw_csv import CsvLayout, parse_csv_lines
from skytables.streaming.arrivals import configure_stream_writer

_POLL_SECONDS = 1


def index_line_stream(
    lines: DataFrame,
    layout: CsvLayout,
    output: str,
    order: int = INDEX_ORDER,
    every: str | None = None,
) -> DataFrame:
    """Stream valid lines to ``catalog``, partitioned by base cell, and invalid lines to ``quarantine``.

    Both are append-only Spark file sinks, whose commit logs give exactly-once output across restarts. Returns
    the catalog once all available input is processed or, if ``every`` is set, once the queries are stopped.
    """
    parsed = parse_csv_lines(lines, layout)
    catalog = degrade_catalog(
        with_pixel(get_valid_lines(parsed), order), 0, order, "base_cell"
    )
    writers = {
        "catalog": catalog.writeStream.partitionBy("base_cell"),
        "quarantine": get_invalid_lines(parsed).writeStream,
    }
    active_queries = []
    try:
        for name, writer in writers.items():
            configured_writer = configure_stream_writer(
                writer, files.join(output, "checkpoints", name), every
            )
            active_queries.append(
                configured_writer.start(files.join(output, name), format="parquet")
            )
        while active_queries:
            # Poll the queries in turn so that a failure in either one fails the job.
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
    return lines.sparkSession.read.schema(catalog.schema).parquet(
        files.join(output, "catalog")
    )
