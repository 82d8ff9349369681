"""Tests that every row is assigned a unique key regardless of its ID. All texts are synthetic."""

import pytest

from skytables.llm.keys import assign_document_keys
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import with_clashing_columns


@pytest.mark.parametrize(
    ("id_type", "ids", "keys_are_ids"),
    [
        ("int", [-5, 0, 7, 9], True),
        ("long", [-5, 7, 7, 7, None, None], False),
        ("string", ["a", "b", "c"], False),
        ("string", [], False),
    ],
    ids=["unique", "repeated and null", "no numbers", "empty"],
)
def test_keys_are_unique_and_preserve_id_order(spark, id_type, ids, keys_are_ids):
    rows = [(doc_id, [None, "same text"][i % 2]) for i, doc_id in enumerate(ids)]
    docs = with_clashing_columns(
        brute.table(spark, f"doc_id {id_type}, text string", rows[::-1])
    ).repartition(3)
    keyed = assign_document_keys(docs)
    keyed_rows = sorted(collect_rows(keyed.rows, "key", "id", "text"))
    assert keyed.keys_are_ids == keys_are_ids
    assert (
        len({key for key, _, _ in keyed_rows}) == len(ids)
        and [doc_id for _, doc_id, _ in keyed_rows] == ids
    )
    assert_same_rows(
        collect_rows(keyed.with_ids(keyed.rows.select("key", "text"), "key")), rows
    )

    remaining_df = keyed.without(keyed.rows.select("key").orderBy("key").limit(2))
    assert remaining_df.columns == docs.columns
    assert_same_rows(
        collect_rows(remaining_df, "doc_id", "text"),
        [row[1:] for row in keyed_rows[2:]],
    )
