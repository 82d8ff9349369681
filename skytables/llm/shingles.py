"""Compute word shingle sets and the document frequency of every shingle in a corpus.

Shingles are 64-bit hashes. Most occur in only one document and cannot contribute to an intersection, so each set
is stored as its size and its *shared* shingles. Frequencies are exact, except for hot shingles, which are estimated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skytables.llm.arrays import (
    lengths_to_offsets,
    find,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from skytables.llm.prefix_filter import min_overlap
from skytables.llm.words import (
    combine_hashes,
    split_words,
    text_chunks,
    make_text_udf,
    window_hashes,
)
from skytables.plans.sizing import shuffle_partitions
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# A posting is a (document, shingle) pair. Each task processes one bucket of about this many postings at a time.
POSTINGS_PER_BUCKET = 1_000_000

# A hot shingle accounts for at least this fraction of all postings, which limits their number to about a million.
_MIN_HOT_SHARE = 1e-6
_MIN_HOT_POSTINGS = 1_000
_SAMPLED_PER_HOT_SHINGLE = 25

_POSTINGS_SCHEMA = "bucket long, id_steps array<long>, shingles array<long>"


@dataclass(frozen=True)
class _HotShingles:
    """Sorted shingles that are frequent enough to cause bucket skew, with their estimated document frequencies."""

    shingles: np.ndarray
    frequencies: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingles as a flat array with row offsets.

    A text with fewer than ``width`` words produces one shingle of all its words. A text with no words produces none.
    """
    words = split_words(texts)
    hashes, starts = words.hashes(), words.bounds[:-1]
    windows = np.zeros_like(hashes)
    windows[: max(len(hashes) - width + 1, 0)] = window_hashes(hashes, width)
    for length in range(1, width):
        short_starts = starts[words.counts == length]
        windows[short_starts] = window_hashes(
            hashes[concat_ranges(short_starts, np.full(len(short_starts), length))],
            length,
        )[::length]

    n_windows = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    shingles = windows[concat_ranges(starts, n_windows)].view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_indices = run_offsets(offsets_to_row_indices(offsets), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def summarise_set(text: Column | str, width: int) -> Column:
    """Return a struct with the ``size`` and 128-bit ``fingerprint`` of a text's shingle set."""

    def summarise(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(digests, pa.binary())], ["size", "fingerprint"]
        )

    return make_text_udf(summarise, "struct<size long, fingerprint binary>")(text)


def find_shared_shingles(
    texts: DataFrame,
    candidates: DataFrame,
    n_postings: int,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the sets of ``candidates`` (``id``, ``size``) with enough shared shingles to be able to meet ``threshold``.

    The output has ``id``, ``size``, the shared ``shingles`` in ascending frequency order, and ``centrality``, which
    is higher for sets whose shingles are more common. Postings are shuffled in packed blocks: first by shingle
    for counting and then, if shared, by document. Hot shingles are salted by document id.
    """
    n_buckets = max(
        -(-n_postings // POSTINGS_PER_BUCKET),
        2 * shuffle_partitions(texts.sparkSession),
    )
    hot = _estimate_hot_shingles(
        texts,
        width,
        max(n_postings / n_buckets / 4, n_postings * _MIN_HOT_SHARE, _MIN_HOT_POSTINGS),
    )

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                shingles, offsets = shingle_sets(batch["text"][chunk], width)
                ids = np.repeat(batch["id"][chunk].to_numpy(), np.diff(offsets))
                salt = _document_bucket(ids, n_buckets) * (
                    find(hot.shingles, shingles) >= 0
                )
                yield _pack_postings(
                    ((shingles >> 8) + salt) % n_buckets, ids, shingles=shingles
                )

    def count_shared_shingles(blocks: pa.Table) -> pa.Table:
        ids, shingles = _unpack_postings(blocks, "shingles")
        frequencies = _document_frequencies(shingles, hot)
        shared_indices = np.flatnonzero(frequencies > 1)
        columns = {
            "shingles": shingles[shared_indices],
            "frequencies": frequencies[shared_indices],
        }
        return pa.table(
            _pack_postings(
                _document_bucket(ids[shared_indices], n_buckets),
                ids[shared_indices],
                **columns,
            )
        )

    def build_sets(blocks: pa.Table, sizes: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            *_unpack_postings(blocks, "shingles", "frequencies"),
            sizes.sort_by("id"),
            threshold,
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        needs_repartition = n_buckets // 2 > shuffle_partitions(df.sparkSession)
        return (
            df.repartition(n_buckets // 2, "bucket") if needs_repartition else df
        ).groupBy("bucket")

    grouped_postings = group_by_bucket(
        texts.mapInArrow(bucket_by_shingle, _POSTINGS_SCHEMA)
    )
    shared_postings = grouped_postings.applyInArrow(
        count_shared_shingles, f"{_POSTINGS_SCHEMA}, frequencies array<long>"
    )
    bucket_udf = F.arrow_udf(
        lambda ids: pa.array(_document_bucket(ids.to_numpy(), n_buckets)), "long"
    )
    grouped_candidates = group_by_bucket(
        candidates.select(bucket_udf("id").alias("bucket"), "id", "size")
    )
    schema = "id long, size long, shingles array<long>, centrality double"
    return (
        group_by_bucket(shared_postings)
        .cogroup(grouped_candidates)
        .applyInArrow(build_sets, schema)
    )


def _estimate_hot_shingles(
    texts: DataFrame, width: int, min_postings: float
) -> _HotShingles:
    fraction = _SAMPLED_PER_HOT_SHINGLE / min_postings
    shingles_udf = make_text_udf(
        lambda chunk: to_list_array(*shingle_sets(chunk, width)), "array<long>"
    )
    sampled = texts.sample(fraction, seed=0).select(
        F.explode(shingles_udf("text")).alias("shingle")
    )
    hot = (
        sampled.groupBy("shingle")
        .count()
        .filter(F.col("count") >= _SAMPLED_PER_HOT_SHINGLE)
        .toArrow()
    )
    hot = hot.sort_by("shingle")
    return _HotShingles(
        hot["shingle"].to_numpy(), (hot["count"].to_numpy() / fraction).astype(np.int64)
    )


def _document_bucket(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    hashes = combine_hashes(ids.view(np.uint64), np.uint64(0)) >> np.uint64(32)
    return (hashes * np.uint64(n_buckets) >> np.uint64(32)).view(np.int64)


def _pack_postings(
    buckets: np.ndarray, ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row of list columns per bucket. Ids are delta-encoded for much better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, ids = buckets[order], ids[order]
    offsets = run_offsets(buckets)
    deltas = np.diff(ids, prepend=0)
    deltas[offsets[:-1]] = ids[offsets[:-1]]
    list_arrays = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "id_steps": to_list_array(deltas, offsets),
            **list_arrays,
        }
    )


def _unpack_postings(blocks: pa.Table, *column_names: str) -> list[np.ndarray]:
    deltas, offsets = from_list_array(blocks["id_steps"])
    prefix_sums = np.cumsum(deltas)
    ids = prefix_sums - np.repeat(
        prefix_sums[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets)
    )
    return [ids, *(from_list_array(blocks[name])[0] for name in column_names)]


def _document_frequencies(shingles: np.ndarray, hot: _HotShingles) -> np.ndarray:
    """Return the document frequency of each posting's shingle. Hot shingles use the same estimate in every bucket."""
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    hot_indices = find(hot.shingles, distinct)
    counts[hot_indices >= 0] = hot.frequencies[hot_indices[hot_indices >= 0]]
    return counts[inverse]


def _build_ordered_sets(
    ids: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    candidates: pa.Table,
    threshold: Fraction,
) -> pa.Table:
    candidate_ids = candidates["id"].to_numpy()
    sizes = candidates["size"].to_numpy()
    row_indices = find(candidate_ids, ids)
    n_shared = np.bincount(row_indices[row_indices >= 0], minlength=len(sizes))
    has_min_overlap = n_shared >= min_overlap(sizes, threshold)
    posting_indices = np.flatnonzero(np.append(has_min_overlap, False)[row_indices])
    order = posting_indices[
        np.lexsort(
            (
                shingles[posting_indices],
                frequencies[posting_indices],
                row_indices[posting_indices],
            )
        )
    ]
    offsets = lengths_to_offsets(n_shared[has_min_overlap])
    sizes = sizes[has_min_overlap]
    log_freq_sums = np.bincount(
        offsets_to_row_indices(offsets), np.log(frequencies[order]), len(sizes)
    )
    columns = [
        candidate_ids[has_min_overlap],
        sizes,
        to_list_array(shingles[order], offsets),
        log_freq_sums / sizes,
    ]
    return pa.table(columns, ["id", "size", "shingles", "centrality"])
