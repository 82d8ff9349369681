"""Tests on small synthetic catalogs with hand-computed expected results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from skytables.functions.sphere import ARCSEC
from skytables.operators import (
    cells,
    counterparts,
    diagnostics,
    layout,
    measurements,
    pyramid,
)
from skytables.operators.one_to_one import one_to_one_matches
from skytables.queries import cell_matches, indexing
from skytables.sources.tables import SCHEMAS
from skytables.streaming.known_sources import KnownSources
from skytables.streaming.matching import DetectionLabeller, RepeatPairFinder
from skytables.streaming.monitoring import (
    DailyCellCounter,
    FootprintTracker,
    NewSourceAlerter,
)
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows

START = datetime(2021, 1, 31, 23, 30, tzinfo=timezone.utc)
IDS = ("source_id", "detection_id")

# Two pairs of sources with equivalent coordinates (RA 0/360 and the north pole), and a detection at or near each.
COINCIDENT_SOURCES = [
    (1, 360.0, 10.0),
    (2, 0.0, 10.0),
    (3, 200.0, 90.0),
    (4, 20.0, 90.0),
]
NEARBY_DETECTIONS = [(11, 0.0, 10.0), (13, 20.0, 89.99999)]


def sources(spark, rows):
    return brute.table(
        spark, "source_id long, ra_deg double, dec_deg double, mag double", rows
    )


def detections(spark, rows):
    schema = "detection_id long, ra_deg double, dec_deg double, observed_at timestamp, band string, mag double"
    return brute.table(spark, schema, rows).selectExpr(
        "*", "timestamp'2021-02-03 00:00:00Z' AS delivered_at"
    )


def north(row_id, offset_arcsec, *extra_values):
    return (row_id, 30.0, 20.0 + offset_arcsec * ARCSEC, *extra_values)


def time_after_start(**timedelta_kwargs):
    return START + timedelta(**timedelta_kwargs)


def test_equivalent_coordinates_break_ties_by_smallest_id(spark):
    sources_df = sources(spark, COINCIDENT_SOURCES)
    detections_df = detections(spark, NEARBY_DETECTIONS)
    for match_fn in (counterparts.mutual_best_matches, one_to_one_matches):
        assert sorted(collect_rows(match_fn(sources_df, detections_df), *IDS)) == [
            (1, 11),
            (3, 13),
        ]
    assert sorted(
        collect_rows(counterparts.merged_catalog(sources_df, detections_df), *IDS)
    ) == [(1, 11), (2, None), (3, 13), (4, None)]
    assert sorted(
        collect_rows(
            measurements.detection_offsets(sources_df, detections_df, ARCSEC), *IDS
        )
    ) == [(1, 11), (3, 13)]
    nearest_df = counterparts.nearest_counterpart(
        sources(spark, NEARBY_DETECTIONS), detections(spark, COINCIDENT_SOURCES)
    )
    assert sorted(collect_rows(nearest_df, *IDS)) == [(11, 1), (13, 3)]


def test_large_data_plan_resolves_match_conflicts_and_labels_crowded_field(
    spark, as_if_large
):
    sources_df = sources(spark, [north(n, 0.01 * n) for n in range(8)])
    detections_df = detections(
        spark,
        [
            north(10, 0.021),
            north(11, 0.022),
            north(11, 0.022),
            north(12, 0.18),
            north(13, 0.3),
        ],
    )
    expected = [(2, 10), (3, 11), (7, 12)]
    assert (
        sorted(
            collect_rows(
                one_to_one_matches(
                    sources_df.filter("source_id IN (2, 3, 7)"), detections_df
                ),
                *IDS,
            )
        )
        == expected
    )
    labelled_df = counterparts.merged_catalog(sources_df, detections_df).filter(
        "detection_id IS NOT NULL"
    )
    assert_same_rows(
        collect_rows(labelled_df, *IDS), [(2, 10), (2, 11), (7, 12), (None, 13)]
    )


def test_proper_motions_photometry_and_light_curves(spark):
    sources_df = sources(spark, [north(1, 0, 10.0)])
    bands = ["g", " G", "g", "r", None]
    mags = [12.0, 13.0, 17.0, 11.0, 9.0]
    detection_rows = [
        north(9 - n, 0.02 * n, time_after_start(days=365.25 * n), bands[n], mags[n])
        for n in range(5)
    ]
    detections_df = detections(spark, detection_rows + detection_rows[:2])
    assert collect_rows(measurements.proper_motions(sources_df, detections_df)) == [
        pytest.approx((1, 5, 0, 0.02), abs=1e-9)
    ]
    expected_photometry = [
        (1, "g", 3, 14.0, 12.0, 17.0, 4.0),
        (1, "r", 1, 11.0, 11.0, 11.0, 1.0),
    ]
    assert_same_rows(
        collect_rows(measurements.counterpart_photometry(sources_df, detections_df)),
        expected_photometry,
    )
    light_curve_rows = collect_rows(
        measurements.light_curves(sources_df, detections_df),
        "band",
        "point_no",
        "detection_id",
        "scatter_mag",
    )
    assert_same_rows(
        light_curve_rows,
        [
            ("g", 1, 9, 7**0.5),
            ("g", 2, 8, 7**0.5),
            ("g", 3, 7, 7**0.5),
            ("r", 1, 6, None),
        ],
    )


def test_match_diagnostics(spark):
    sources_df = sources(
        spark, [north(1, 0), north(2, 0.2), north(3, 5), (4, 200.0, -40.0)]
    )
    detections_df = detections(spark, [north(11, 0.01), north(11, 0.01), north(12, 15)])
    assert collect_rows(
        diagnostics.radius_sweep(sources_df, detections_df, [1, 2])
    ) == [(1, 1, 1, 1, 0), (2, 2, 2, 1, 1)]
    chance_matches_df = diagnostics.chance_match_rate(
        sources_df, detections_df, [0, 10, 20], {"n_matched": ARCSEC}
    )
    assert sorted(collect_rows(chance_matches_df)) == [
        (0, 4, 2),
        (10, 4, 1),
        (20, 4, 0),
    ]
    unmatched_df = counterparts.unmatched_in_coverage(
        sources_df, detections_df, coverage_order=0
    )
    assert sorted(collect_rows(unmatched_df, "source_id", "cell", "n_detections")) == [
        (2, 0, 2),
        (3, 0, 2),
    ]
    assert collect_rows(
        diagnostics.pair_cost_by_order(sources_df, detections_df, [0])
    ) == [(0, 1, 9, 0, 9)]
    earlier_catalog_df = sources(
        spark, [north(21, 0.1), north(22, -0.12)]
    ).withColumnRenamed("source_id", "line_id")
    three_way_matches_df = counterparts.match_three_catalogs(
        earlier_catalog_df, sources_df, detections_df, "line_id"
    )
    assert collect_rows(three_way_matches_df) == [
        pytest.approx((21, 1, 11, 0.1 * ARCSEC))
    ]


def test_match_across_base_cell_boundary_counts_as_split(spark):
    sources_df = sources(spark, [(1, 89.99999, 60.0)])
    detections_df = detections(spark, [(11, 90.00001, 60.0), (12, 89.99999, 60.0)])
    assert collect_rows(
        diagnostics.edge_loss_by_cell(sources_df, detections_df, area_order=0)
    ) == [(0, 2, 1, 0, 1)]


def test_cell_summaries(spark):
    rows = [
        (1, 5, 1.0, 1.0),
        (2, 5, 1.0, 1.0),
        (3, 6, 2.0, 2.0),
        (4, 4**15, 3.0, 3.0),
        (0, 16, 4.0, 4.0),
    ]
    indexed_df = brute.table(
        spark, "source_id long, pix long, ra_deg double, dec_deg double", rows
    )
    assert sorted(collect_rows(cells.cell_members(indexed_df, 14), "cell", "ids"))[
        0
    ] == (1, [1, 2, 3])
    assert collect_rows(cells.dense_cells(indexed_df, 14, 2)) == [(1, 3)]
    assert sorted(
        collect_rows(cells.crowded_sources(indexed_df, 15, 1), "source_id")
    ) == [(1,), (2,)]
    assert set(collect_rows(pyramid.count_occupied_cells(indexed_df))) > {
        (0, 2, 5),
        (12, 2, 5),
        (13, 3, 5),
        (15, 4, 5),
    }
    assert collect_rows(layout.head_sources(indexed_df, 4), "source_id") == [
        (1,),
        (2,),
        (3,),
        (0,),
    ]
    assert sorted(collect_rows(layout.partition_profile(indexed_df, 0))) == [
        (0, 4, 1, 5, 16),
        (1, 1, 1, 4**15, 4**15),
    ]


def test_batch_reads_only_nearby_sources(spark, tmp_path):
    known_sources = KnownSources(
        sources(spark, [*COINCIDENT_SOURCES, (5, 180.0, -40.0), (6, 359.99999, 10.0)]),
        str(tmp_path),
        ARCSEC,
    )
    assert sorted(
        collect_rows(
            known_sources.near(detections(spark, NEARBY_DETECTIONS[:1])), "source_id"
        )
    ) == [(1,), (2,), (6,)]


@pytest.mark.parametrize(
    ("job_class", "columns", "expected"),
    [
        (
            DetectionLabeller,
            IDS,
            [(1, 11), (3, 13), (None, 21), (None, 22), (None, 23)],
        ),
        (NewSourceAlerter, ["n_detections"], [(3,)]),
        (RepeatPairFinder, ["a_id", "b_id"], [(21, 22)]),
        (
            DailyCellCounter,
            ["observed_on", "n_detections", "n_late"],
            [(START.date(), 1, 1), (date(2021, 2, 1), 2, 0)],
        ),
        (FootprintTracker, ["cell_order"], [(10,)] * 3),
    ],
    ids=["labels", "alerts", "repeats", "counts", "footprint"],
)
def test_streaming_jobs_process_two_batches_with_large_data_plan(
    spark, as_if_large, tmp_path, job_class, columns, expected
):
    needs_sources = job_class in (DetectionLabeller, NewSourceAlerter)
    job = job_class(
        sources(spark, COINCIDENT_SOURCES) if needs_sources else spark, str(tmp_path)
    )
    first_batch = [*NEARBY_DETECTIONS, north(22, 0, time_after_start(minutes=60))]
    second_batch = [
        first_batch[0],
        first_batch[2],
        north(21, 0, START),
        north(23, 0, time_after_start(minutes=121)),
    ]
    for batch_id, rows in enumerate((first_batch, second_batch)):
        job.process(detections(spark, rows).drop("band", "mag"), batch_id)
    assert_same_rows(collect_rows(job.result(), *columns), expected)


def test_deduplicates_lines_by_parsed_cell_and_coordinates(spark, tmp_path):
    lines = [
        "(7,1.5,0.25)",
        "(+7,(15e-1, .250))\r",
        "(8,1.5,0.25)",
        "(7,1.5,0.5)",
        "(7,0.25,1.5)",
        "(7,1.5)",
    ]
    lines_df = brute.table(
        spark,
        SCHEMAS["optical_indexed"],
        [(n, f"file{n % 2}", line) for n, line in enumerate(lines)],
    )
    lines_df.write.parquet(f"{tmp_path}/optical_indexed.parquet")
    actual = collect_rows(indexing.distinct_sources(spark, str(tmp_path)))
    assert sorted(actual) == [
        (7, 0.25, 1.5),
        (7, 1.5, 0.25),
        (7, 1.5, 0.5),
        (8, 1.5, 0.25),
    ]


def test_sort_by_pixel_returns_pairs_in_pixel_order(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Positions in base cells 0, 4 and 8.
    north_pos = (40.0, 50.0)
    equatorial_pos = (1.0, 2.0)
    south_pos = (40.0, -50.0)
    tables = {
        "infrared_sources": [
            (1, *south_pos),
            (4, *north_pos),
            (3, *equatorial_pos),
            (2, *north_pos),
        ],
        "optical_detections": [
            (6, 0, *south_pos),
            (9, 0, *north_pos),
            (7, 0, *equatorial_pos),
            (8, 0, *north_pos),
        ],
    }
    for name, rows in tables.items():
        brute.table(spark, SCHEMAS[name], rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    actual = [
        (row.row_no, *row[2:])
        for row in cell_matches.sort_by_pixel(spark, str(tmp_path)).collect()
    ]
    assert actual == [(1, 2, 8), (2, 2, 9), (3, 4, 8), (4, 4, 9), (5, 3, 7), (6, 1, 6)]
