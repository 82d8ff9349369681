"""Corpus directory fixture for end-to-end query tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(data_dir, tmp_path_factory):
    """Write the smallest sample corpus plus edge-case documents: no source or language, some null or duplicate IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = [(-1 - index, text) for index, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    edge_cases += [
        edge_cases[3],
        (-4, "the same line again"),
        (None, "one"),
        (None, "same line"),
        (None, None),
    ]
    extra_rows = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases],
        "labels": [{"doc_id": -1, "quality": 1, "toxic": 1}, {"doc_id": -4}],
        "benchmark": [{"item_id": -1, "text": "Same line"}, {"item_id": -2}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
