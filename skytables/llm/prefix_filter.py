"""Adaptive prefix filtering for set similarity joins, run by a task on the sets in one cell.

With tokens sorted in a global order, two sets with sufficient overlap share at least ``l`` tokens of their
``l``-prefixes, which are ``l - 1`` tokens longer than the standard prefixes. Each set extends its prefix
as long as the expected saving in candidate verification exceeds the cost of reading the extra
posting lists (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from skytables.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_MATCHES = 8

# Fixed cost of one prefix extension, in tokens read, and the number of postings sampled to estimate its benefit.
_STEP_COST = 2_000
_SAMPLE_SIZE = 64


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum token overlap that sets of these sizes need to reach similarity ``threshold``."""
    return -(-sizes * threshold.numerator // threshold.denominator)


class PrefixIndex:
    """An inverted index over the prefixes of sets sorted by size. Each set probes the sets before it.

    ``tokens`` and the offsets in ``bounds`` give each set's tokens in the global order. Tokens unique to one
    set sort first, so they are omitted and only count towards ``sizes``. A token's *level* in a set is the
    smallest ``l`` whose ``l``-prefix contains it.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        bounds: np.ndarray,
        threshold: Fraction,
    ) -> None:
        distinct_tokens, self._tokens = np.unique(tokens, return_inverse=True)
        self._sizes = sizes
        self._bounds = bounds
        self._lengths = np.diff(bounds)
        self._threshold = threshold
        self._is_member = np.zeros(len(distinct_tokens), bool)
        self._probe_overlap = min_overlap(sizes, threshold)

        # An indexed set is only probed by larger sets, which require more overlap, so its prefix is shorter.
        set_ids = offsets_to_row_indices(bounds)
        prefix_ends = bounds[1:] - min_overlap(sizes, 2 * threshold / (1 + threshold))
        levels = np.arange(len(tokens)) - prefix_ends[set_ids] + 1
        self._lists = {}
        for level in range(1, MAX_MATCHES + 1):
            entries = np.flatnonzero(levels == level if level > 1 else levels <= 1)
            keys = np.sort(self._tokens[entries] << 32 | set_ids[entries])
            self._lists[level] = keys, keys.astype(np.int32)

    def candidates(self, probe: int) -> tuple[np.ndarray, int]:
        """Return the earlier sets that may be similar to ``probe``, most likely first, and the required match count."""
        probe_tokens = self._own_tokens(probe)
        prefix_length = len(probe_tokens) - self._probe_overlap[probe] + 1
        match_counts = np.bincount(
            self._holders(1, probe_tokens[: max(prefix_length, 0)], probe),
            minlength=probe,
        )
        candidate_ids = np.flatnonzero(match_counts)
        candidate_ids = candidate_ids[
            np.minimum(self._lengths[candidate_ids], len(probe_tokens))
            >= self._needed(probe, candidate_ids)
        ]

        level = 1
        while (
            level < min(MAX_MATCHES, self._probe_overlap[probe])
            and self._lengths[candidate_ids].sum() > _STEP_COST
        ):
            extended_prefix = probe_tokens[: prefix_length + level]
            deltas = [
                (level + 1, extended_prefix),
                *(
                    (lower_level, extended_prefix[-1:])
                    for lower_level in range(1, level + 1)
                ),
            ]
            extra = np.concatenate([self._holders(*delta, probe) for delta in deltas])
            if self._expected_saving(
                candidate_ids[match_counts[candidate_ids] == level], extra
            ) <= _STEP_COST + len(extra):
                break
            level += 1
            match_counts += np.bincount(extra, minlength=probe)
            candidate_ids = candidate_ids[match_counts[candidate_ids] >= level]
        return (
            candidate_ids[np.argsort(-match_counts[candidate_ids], kind="stable")],
            level,
        )

    def verify(
        self, probe: int, candidate_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold against ``probe``, with their exact Jaccard similarities."""
        probe_tokens = self._own_tokens(probe)
        lengths = self._lengths[candidate_ids]
        self._is_member[probe_tokens] = True
        overlaps = row_sums(
            self._is_member[
                self._tokens[concat_ranges(self._bounds[candidate_ids], lengths)]
            ],
            lengths_to_offsets(lengths),
        )
        self._is_member[probe_tokens] = False
        is_similar = overlaps >= self._needed(probe, candidate_ids)
        candidate_ids = candidate_ids[is_similar]
        overlaps = overlaps[is_similar]
        return candidate_ids, overlaps / (
            self._sizes[probe] + self._sizes[candidate_ids] - overlaps
        )

    def all_links(self) -> Iterator[tuple[int, int, float]]:
        """Yield every similar pair with its similarity."""
        for probe in range(1, len(self._sizes)):
            for match_id, similarity in zip(
                *self.verify(probe, self.candidates(probe)[0])
            ):
                yield probe, match_id, similarity

    def spanning_links(
        self, components: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield enough pairs to form the same connected components as :meth:`all_links`, given known ``components``.

        Candidates are verified in growing batches and skipped once they are in the probe's component. In a
        cluster of near-duplicates, each set therefore needs only about one verification.
        """
        components = components.copy()
        for probe in range(1, len(self._sizes)):
            pending, batch_size = self.candidates(probe)[0], 1
            while len(pending := pending[components[pending] != components[probe]]):
                for match_id, similarity in zip(
                    *self.verify(probe, pending[:batch_size])
                ):
                    if components[match_id] != components[probe]:
                        components[components == components[probe]] = components[
                            match_id
                        ]
                        yield probe, match_id, similarity
                pending = pending[batch_size:]
                batch_size = 8 * batch_size

    def _own_tokens(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _needed(self, probe: int, candidate_ids: np.ndarray) -> np.ndarray:
        return min_overlap(
            self._sizes[probe] + self._sizes[candidate_ids],
            self._threshold / (1 + self._threshold),
        )

    def _holders(self, level: int, tokens: np.ndarray, before_id: int) -> np.ndarray:
        """Return the set ids below ``before_id``, once for each of ``tokens`` that the set contains at ``level``."""
        keys, set_ids = self._lists[level]
        starts = keys.searchsorted(tokens << 32)
        return set_ids[
            concat_ranges(starts, keys.searchsorted(tokens << 32 | before_id) - starts)
        ]

    def _expected_saving(self, borderline_ids: np.ndarray, extra: np.ndarray) -> float:
        """Estimate the verification cost saved by pruning candidates with no further match, by sampling ``extra``."""
        if not len(borderline_ids):
            return 0.0
        stride = len(extra) // _SAMPLE_SIZE + 1
        estimated_matches = stride * np.isin(extra[::stride], borderline_ids).sum()
        return (
            max(len(borderline_ids) - estimated_matches, 0)
            * self._lengths[borderline_ids].mean()
        )
