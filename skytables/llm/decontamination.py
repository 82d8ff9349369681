"""Detect benchmark contamination in a corpus using phrase search over its positional index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import lengths_to_offsets, concat_ranges
from skytables.llm.inputs import select_id_and_text
from skytables.llm.positional_index import Segment, indexed_documents
from skytables.llm.words import NOT_ALPHANUMERIC, Words, split_words, text_chunks
from skytables.plans.scratch import materialize
from skytables.plans.sizing import broadcast_limit_bytes, estimated_bytes
from skytables.plans.stages import add_columns, aliased_columns
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

PASSAGES_SCHEMA = "id long, item_id string, start long, end long"
_BLOCK_SCHEMA = (
    "item_ids array<string>, vocabulary binary, word_ids binary, bounds binary"
)

# Target size of the index shard that each task searches for a bundle of benchmark items.
_INDEX_BYTES_PER_TASK = 64 * 1024**2


def find_contaminated_passages(
    index: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2 * 1024**2,
    bundle_bytes: int = 64 * 1024**2,
    item_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Find passages matching ``window`` consecutive words of a benchmark item, with up to ``slop`` extra words.

    Returns the document ``id``, the ``item_id`` as a string, and zero-based word offsets ``start`` (inclusive)
    and ``end`` (exclusive). Overlapping matches for an item are merged on a best-effort basis. An item shorter
    than ``window`` is treated as a single window; null items and items without words never match. Other columns
    are ignored, and empty input produces no rows.

    The index is scanned once. Executors tokenize the items in blocks of ``block_bytes``, and all blocks are
    searched while a segment is open. The benchmark is broadcast if it fits within the broadcast limit. Otherwise
    it is shuffled with the segments in bundles of about ``bundle_bytes``, and each segment is opened once per bundle.
    """
    if window < 1 or slop < 0:
        raise ValueError(f"need window >= 1 and slop >= 0, got {window} and {slop}")
    items = select_id_and_text(benchmark, item_id_col, text_col).filter("text != ''")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitioned_items = items.selectExpr("string(id) AS id", "text").repartition(
        1 + n_bytes // block_bytes
    )
    blocks = partitioned_items.mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes), _BLOCK_SCHEMA
    )
    if n_bytes <= min(broadcast_limit_bytes(index.sparkSession), bundle_bytes):
        return materialize(_search_index_partitions(index, blocks, window, slop))
    return materialize(
        _search_in_bundles(index, blocks, 1 + n_bytes // bundle_bytes, window, slop)
    )


def build_contamination_report(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Summarize contamination for each indexed document.

    Returns ``id``, ``n_words``, ``n_hit`` (words covered by any passage) and sorted ``item_ids``. Items with a
    null id count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    # Fold over the sorted spans, adding only words past the running maximum end so overlaps count once.
    covered_words_expr = """aggregate(sort_array(collect_set(struct(start, `end`))), struct(0L AS words, 0L AS reach),
                   (seen, span) -> struct(seen.words + greatest(span.`end` - greatest(span.start, seen.reach), 0),
                                          greatest(span.`end`, seen.reach))).words"""
    hits = passages.groupBy("id").agg(
        *aliased_columns(
            n_hit=covered_words_expr, item_ids="sort_array(collect_set(item_id))"
        )
    )
    report = indexed_documents(index).join(hits, "id", "left")
    return report.select(
        "id",
        "n_words",
        *aliased_columns(
            n_hit="coalesce(n_hit, 0)", item_ids="coalesce(item_ids, array())"
        ),
    )


def _search_index_partitions(
    index: DataFrame, blocks: DataFrame, window: int, slop: int
) -> DataFrame:
    broadcast_blocks = index.sparkSession.sparkContext.broadcast(blocks.toArrow())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_segments(batches, broadcast_blocks.value, window, slop)

    return index.mapInArrow(search, PASSAGES_SCHEMA)


def _search_in_bundles(
    index: DataFrame, blocks: DataFrame, n_bundles: int, window: int, slop: int
) -> DataFrame:
    """Shuffle segments and blocks so that each (index shard, bundle) pair is searched in its own task."""
    n_shards = max(
        index.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(index) // _INDEX_BYTES_PER_TASK,
    )
    explode_shards, explode_bundles = (
        f"explode(sequence(0, {n - 1}))" for n in (n_shards, n_bundles)
    )
    segments = add_columns(
        index, share=f"pmod(xxhash64(ids), {n_shards})", bundle=explode_bundles
    )
    blocks = add_columns(
        blocks,
        share=explode_shards,
        bundle=f"pmod(xxhash64(item_ids, word_ids), {n_bundles})",
    )
    combined = segments.unionByName(blocks, allowMissingColumns=True)
    combined = add_columns(combined, task=f"int(share * {n_bundles} + bundle)")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        task_segments = rows.filter(rows["ids"].is_valid())
        task_blocks = rows.filter(rows["ids"].is_null())
        return _search_segments(task_segments.to_batches(), task_blocks, window, slop)

    return (
        combined.repartitionById(n_shards * n_bundles, "task")
        .groupBy("task")
        .applyInArrow(search, PASSAGES_SCHEMA)
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"], block_bytes):
            words = split_words(batch["text"][chunk], NOT_ALPHANUMERIC)
            yield pa.record_batch(
                {
                    "item_ids": pa.array(
                        [batch["id"][chunk].to_pylist()], pa.list_(pa.string())
                    ),
                    "vocabulary": [b" ".join(words.vocabulary.to_pylist())],
                    "word_ids": [words.ids.astype("<i4").tobytes()],
                    "bounds": [words.bounds.astype("<i8").tobytes()],
                }
            )


def _unpack_block(block: dict) -> tuple[pa.Array, Words]:
    vocabulary = pc.split_pattern(pa.array([block["vocabulary"]]), b" ").flatten()
    words = Words(
        vocabulary,
        np.frombuffer(block["word_ids"], "<i4"),
        np.frombuffer(block["bounds"], "<i8"),
    )
    return pa.array(block["item_ids"], pa.string()), words


def _windows(
    items: Words, terms: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield item indices and rows of ``terms`` for each window length, skipping windows with a missing term."""
    lengths = np.minimum(items.counts, window)
    cumulative_missing = lengths_to_offsets(terms < 0)
    for length in np.unique(lengths[lengths > 0]):
        item_indices = np.flatnonzero(lengths == length)
        n_windows = items.counts[item_indices] - length + 1
        starts = concat_ranges(items.bounds[item_indices], n_windows)
        is_complete = cumulative_missing[starts] == cumulative_missing[starts + length]
        yield np.repeat(item_indices, n_windows)[is_complete], terms[
            starts[is_complete, None] + np.arange(length)
        ]


def _search_segments(
    batches: Iterable[pa.RecordBatch], blocks: pa.Table, window: int, slop: int
) -> Iterator[pa.RecordBatch]:
    unpacked_blocks = [_unpack_block(block) for block in blocks.to_pylist()]
    for segment in (
        Segment(row.as_py()) for batch in batches for row in batch.to_struct_array()
    ):
        for item_ids, items in unpacked_blocks:
            for phrase_to_item, phrases in _windows(
                items, segment.term_numbers(items.vocabulary)[items.ids], window
            ):
                for phrase_indices, ids, starts, ends in segment.search(phrases, slop):
                    ids, item_indices, starts, ends = _merge_overlaps(
                        ids, phrase_to_item[phrase_indices], starts, ends
                    )
                    yield pa.record_batch(
                        {
                            "id": ids,
                            "item_id": item_ids.take(item_indices),
                            "start": starts,
                            "end": ends,
                        }
                    )


def _merge_overlaps(
    ids: np.ndarray, item_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((starts, item_indices, ids))
    ids = ids[order]
    item_indices = item_indices[order]
    starts = starts[order]
    ends = ends[order]
    is_group_start = np.ones(len(ids), bool)
    is_group_start[1:] = (
        (ids[1:] != ids[:-1])
        | (item_indices[1:] != item_indices[:-1])
        | (starts[1:] > ends[:-1])
    )
    group_starts = np.flatnonzero(is_group_start)
    return (
        ids[group_starts],
        item_indices[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )
