"""Test that streaming jobs match batch results despite late data, duplicates across batches and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from skytables.cli import main
from skytables.queries import inputs, streams
from skytables.sources.stored_table import StoredTable
from skytables.sources.tables import DETECTIONS_SCHEMA
from skytables.streaming.arrivals import read_parquet_stream
from skytables.streaming.matching import DetectionLabeller, RepeatPairFinder
from skytables.streaming.monitoring import (
    DailyCellCounter,
    FootprintTracker,
    NewSourceAlerter,
)
from tests.compare import assert_equals_sql, collect_rows
from tests.stops import inject_failure_once


@pytest.mark.parametrize(
    ("job_class", "expected_sql", "stop_after"),
    [
        (DetectionLabeller, streams.STREAM_MATCH_DETECTIONS_SQL, "append"),
        (RepeatPairFinder, streams.STREAM_REPEAT_PAIRS_SQL, "append"),
        (FootprintTracker, streams.STREAM_FOOTPRINT_SQL, "append"),
        (NewSourceAlerter, streams.STREAM_NEW_SOURCE_ALERTS_SQL, "append"),
        (DailyCellCounter, streams.STREAM_DAILY_CELL_COUNTS_SQL, "overwrite_folders"),
        (DailyCellCounter, streams.STREAM_DAILY_CELL_COUNTS_SQL, "replace_folders"),
    ],
    ids=[
        "labels",
        "repeats",
        "footprint",
        "alerts",
        "counts stopped while publishing",
        "counts stopped before the commit",
    ],
)
def test_interrupted_stream_resumes_without_data_loss_or_duplicates(
    spark, data_dir, tmp_path, monkeypatch, job_class, expected_sql, stop_after
):
    sources, detections = inputs.load_catalogs(spark, data_dir)
    input_dir = str(tmp_path / "inbox")

    def run_stream():
        job = job_class(
            sources if job_class in (DetectionLabeller, NewSourceAlerter) else spark,
            str(tmp_path / "out"),
        )
        return job.run(read_parquet_stream(spark, input_dir, DETECTIONS_SCHEMA))

    # The two input batches overlap, and each has rows from all three years.
    detections.filter("pmod(hash(detection_id), 3) != 0").write.parquet(input_dir)
    run_stream()
    detections.filter("pmod(hash(detection_id), 3) != 1").write.parquet(
        input_dir, mode="append"
    )
    inject_failure_once(monkeypatch, StoredTable, stop_after, after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    assert_equals_sql(run_stream(), data_dir, expected_sql)


def test_incoming_csv_files_are_indexed_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    # Synthetic lines, including a header that cannot be indexed.
    for name, text in (
        ("first.csv", "tag,ra,dec\r\nA,0,0\r\n"),
        ("second.csv", "A,0,0\nB,45,45\n"),
        ("empty.csv", ""),
    ):
        (input_dir / name).write_text(text, newline="")
        assert main(["stream-index", str(input_dir), str(output_dir)]) == 0
    assert sorted(
        collect_rows(spark.read.parquet(f"{output_dir}/catalog"), "tag", "base_cell")
    ) == [("A", 4), ("A", 4), ("B", 0)]
    assert collect_rows(spark.read.parquet(f"{output_dir}/quarantine")) == [
        ("first.csv", "tag,ra,dec\r", "not_a_number")
    ]
