"""Schemas and I/O for the standard tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytables.sources import files

LINES_SCHEMA = "line_id long, file_name string, raw_line string"
DETECTIONS_SCHEMA = """detection_id long, field_id long, ra_deg double, dec_deg double, err_deg double,
                       band string, mag double, observed_at timestamp, delivered_at timestamp"""

SCHEMAS = {
    "optical_detections": DETECTIONS_SCHEMA,
    "infrared_sources": "source_id long, ra_deg double, dec_deg double, err_deg double, mag double, remarks string",
    "infrared_lines": LINES_SCHEMA,
    "optical_lines": LINES_SCHEMA,
    "infrared_indexed": LINES_SCHEMA,
    "optical_indexed": LINES_SCHEMA,
    "source_updates": """update_id long, source_id long, issued_at timestamp, withdrawn boolean,
                         ra_deg double, dec_deg double, err_deg double, mag double""",
    "region_cells": "region_id long, is_mask boolean, cell_order int, cell long",
    "search_cones": "cone_id long, ra_deg double, dec_deg double, radius_deg double",
    "vetted_pairs": "review_id long, source_id long, detection_id long, same_object boolean",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it need no shuffle."""
    return spark.read.schema(schema).parquet().limit(0)


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet, then read it back."""
    df.write.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)
