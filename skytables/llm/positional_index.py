"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each row is a *segment* holding the postings for a few megabytes of
complete texts. This keeps posting lists short even for frequent words, and neither indexing nor searching
needs a shuffle. Words are runs of letters, digits and non-ASCII characters; only A-Z is lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_budget,
)
from skytables.llm.inputs import deduplicate_by_id, repartition_if_small
from skytables.llm.words import NOT_ALPHANUMERIC, split_words, text_chunks
from skytables.plans.scratch import new_scratch_path
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SEGMENT_BYTES = 4 * 1024**2
SEGMENT_SCHEMA = "ids array<long>, n_words array<long>, terms binary, term_counts binary, position_steps binary"

# Segments are large rows, so the writer must check its size after every row to keep row groups small.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.size.row.check.min": 1,
}

_CANDIDATES_PER_BATCH = 500_000


def build_index(
    docs: DataFrame,
    path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Index every word of every text, write the segments to ``path`` or scratch space, and return them.

    A null text has no words. Ids must be integers. Rows with a null id are dropped, and the rest are deduplicated
    by id, keeping the maximum text. To index all rows, use keys from :func:`~skytables.llm.keys.assign_document_keys`.
    Other columns are ignored, and empty input produces no segments. A text is never split across segments, so a
    task needs memory of about 20 times the size of the longest text.
    """
    texts = repartition_if_small(
        deduplicate_by_id(docs, id_col, text_col).withColumn(
            "id", F.col("id").cast("long")
        )
    )
    path = path or new_scratch_path(docs.sparkSession, "index")
    texts.mapInArrow(_build_segments, SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)
    return docs.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``id`` and ``n_words`` of every document in the index."""
    return index.select(F.inline(F.arrays_zip("ids", "n_words"))).toDF("id", "n_words")


class Segment:
    """One index row, decoded for searching. Positions are numbered consecutively across its documents."""

    def __init__(self, row: dict) -> None:
        self._ids = np.array(row["ids"], np.int64)
        self._document_bounds = lengths_to_offsets(np.array(row["n_words"]))
        joined_terms = pa.array([zstandard.decompress(row["terms"])], pa.binary())
        self._term_counts = _decompress(row["term_counts"])
        self._terms = pc.split_pattern(joined_terms, b" ").flatten()[
            : len(self._term_counts)
        ]
        self._list_bounds = lengths_to_offsets(self._term_counts)
        positions = np.cumsum(_decompress(row["position_steps"]), dtype=np.int64)
        # Pack term id and position into one sorted key so a single binary search can probe any posting list.
        keys = (
            np.repeat(np.arange(len(self._terms)) << 32, self._term_counts) | positions
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def term_numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's term id in this segment, or -1 if it is absent. ``words`` must be distinct."""
        word_indices = pc.index_in(self._terms, words).fill_null(-1).to_numpy()
        term_ids = np.full(len(words), -1)
        term_ids[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        return term_ids

    def search(
        self, phrases: np.ndarray, slop: int = 0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Find in-order matches of ``phrases`` (rows of term ids) with at most ``slop`` intervening words.

        Yields batches of (row index in ``phrases``, document id, start, exclusive end), with zero-based word
        positions within the document. A match never contains a shorter match of the same phrase.
        """
        searchable = np.flatnonzero((phrases >= 0).all(axis=1))
        counts = self._term_counts[phrases[searchable]]
        for batch in slice_by_budget(counts.min(axis=1), _CANDIDATES_PER_BATCH):
            rarest_first = np.argsort(counts[batch], axis=1, kind="stable")
            phrase_idx, first_pos, last_pos = self._intersect(
                phrases[searchable[batch]], rarest_first, slop
            )
            doc_idx = np.searchsorted(self._document_bounds, first_pos, "right") - 1
            within_doc = last_pos < self._document_bounds[doc_idx + 1]
            doc_starts = self._document_bounds[doc_idx]
            matches = (
                searchable[batch][phrase_idx],
                self._ids[doc_idx],
                first_pos - doc_starts,
                last_pos - doc_starts + 1,
            )
            yield tuple(column[within_doc] for column in matches)

    def _intersect(
        self, phrases: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Shift each term's posting list by its offset in the phrase and intersect the lists, shortest first."""
        anchor_terms = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        lengths = self._term_counts[anchor_terms]
        phrase_idx = np.repeat(np.arange(len(phrases)), lengths)
        starts = (
            self._keys[concat_ranges(self._list_bounds[anchor_terms], lengths)]
            & 0xFFFFFFFF
        ) - rarest_first[phrase_idx, 0]
        for offsets in rarest_first.T[1:]:
            expected_keys = (
                (phrases[phrase_idx, offsets[phrase_idx]] << 32)
                + starts
                + offsets[phrase_idx]
            )
            within_slop = (
                self._keys[self._keys.searchsorted(expected_keys - slop)]
                <= expected_keys + slop
            )
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
        if not slop:
            return phrase_idx, starts, starts + phrases.shape[1] - 1
        return self._tightest_spans(
            phrases, phrase_idx, rarest_first[phrase_idx, 0], starts, slop
        )

    def _tightest_spans(
        self,
        phrases: np.ndarray,
        phrase_idx: np.ndarray,
        anchors: np.ndarray,
        starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Find minimal spans by expanding from each anchor to the nearest occurrence of each remaining term."""
        length = phrases.shape[1]
        first_pos = starts + anchors
        last_pos = starts + anchors
        matched = np.ones(len(phrase_idx), bool)
        for step in range(1, length):
            for ends, offsets, forward in (
                (last_pos, anchors + step, True),
                (first_pos, anchors - step, False),
            ):
                rows = np.flatnonzero(matched & (offsets >= 0) & (offsets < length))
                terms = phrases[phrase_idx[rows], offsets[rows]]
                keys = self._keys[
                    self._keys.searchsorted((terms << 32) + ends[rows] + forward)
                    - (not forward)
                ]
                matched[rows], ends[rows] = keys >> 32 == terms, keys & 0xFFFFFFFF
        matched = np.flatnonzero(matched & (last_pos - first_pos < length + slop))
        phrase_idx = phrase_idx[matched]
        first_pos = first_pos[matched]
        last_pos = last_pos[matched]
        # Both endpoints are monotonic in the anchor position, so nested spans must share an endpoint.
        distinct = run_offsets(phrase_idx, first_pos, last_pos)[:-1]
        phrase_idx = phrase_idx[distinct]
        first_pos = first_pos[distinct]
        last_pos = last_pos[distinct]
        minimal = np.intersect1d(
            run_offsets(phrase_idx, first_pos)[:-1],
            run_offsets(phrase_idx, last_pos)[1:] - 1,
        )
        return phrase_idx[minimal], first_pos[minimal], last_pos[minimal]


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"], SEGMENT_BYTES):
            words = split_words(batch["text"][chunk], NOT_ALPHANUMERIC)
            positions = np.sort(
                words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
            ).astype(np.int32)
            segment = {
                "ids": batch["id"][chunk].to_numpy(),
                "n_words": words.counts,
                "terms": zstandard.compress(
                    b" ".join(words.vocabulary.to_numpy(zero_copy_only=False)), 1
                ),
                "term_counts": _compress(np.bincount(words.ids)),
                "position_steps": _compress(np.diff(positions, prepend=0)),
            }
            yield pa.record_batch({name: [value] for name, value in segment.items()})


def _compress(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffling them first so the mostly zero high bytes form runs."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.column_stack(list(byte_planes)).view("<i4").ravel()
