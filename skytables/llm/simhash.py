"""SimHash fingerprints (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Each distinct term in a text is hashed to one sign per bit, and each bit is set by a weighted majority vote. The
fraction of bits that differ between two fingerprints estimates the angle between their term vectors, divided by
180 degrees. A fingerprint is an array of longs. See :mod:`skytables.llm.block_tables` for near-duplicate search.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skytables.llm.arrays import offsets_to_row_indices, run_offsets, to_list_array
from skytables.llm.words import combine_hashes, split_words, make_text_udf
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

LANE_BITS = 64

# Term hashes are truncated to this many bits so that the row index and hash fit in one 64-bit sort key.
_TERM_BITS = 42

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Lookup table from byte value to +1 or -1 per bit, least significant bit first.
_SIGNS_OF_BYTE = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def simhash(text: Column | str, *, bits: int = 128, term_words: int = 2) -> Column:
    """Compute the SimHash fingerprint of the full text as ``bits / 64`` longs. The result depends only on that text.

    Text is split on whitespace and lowercased (A-Z only). Each word starts a term of ``term_words`` words, truncated
    at the end of the text. A term's weight increases by 1 each time its count doubles, so common phrases and repeated
    lines do not dominate. Ties are broken by the term with the smallest hash. Null, empty and whitespace-only texts
    have fingerprint 0. A task needs about 40 times the size of its longest text in memory.
    """
    if bits < 1 or bits % LANE_BITS or term_words < 1:
        raise ValueError(
            f"need a multiple of {LANE_BITS} bits and term_words >= 1, got {bits} and {term_words}"
        )
    compute = partial(
        _compute_fingerprints, n_lanes=bits // LANE_BITS, term_words=term_words
    )
    return make_text_udf(compute, "array<long>")(text)


def hamming_distance(a: Column, b: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    lane_distances = F.zip_with(
        a, b, lambda a_lane, b_lane: F.bit_count(a_lane.bitwiseXOR(b_lane))
    )
    return F.aggregate(lane_distances, F.lit(0), lambda total, count: total + count)


def estimate_cosine_similarity(a: Column, b: Column) -> Column:
    """Estimate term-vector cosine similarity from two fingerprints: 1 if equal, about 0 if the texts are unrelated."""
    return F.greatest(
        F.cos(F.pi() * hamming_distance(a, b) / (LANE_BITS * F.size(a))), F.lit(0.0)
    )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(
                fingerprint, lambda lane: F.lpad(F.hex(lane), LANE_BITS // 4, "0")
            ),
            "",
        )
    )


def _compute_fingerprints(texts: pa.Array, n_lanes: int, term_words: int) -> pa.Array:
    row_indices, term_hashes, weights = _compute_term_weights(texts, term_words)
    lanes = [
        _vote(_hash_sign_bits(term_hashes, lane), weights, row_indices, len(texts))
        for lane in range(n_lanes)
    ]
    return to_list_array(
        np.column_stack(lanes).ravel(), n_lanes * np.arange(len(texts) + 1)
    )


def _compute_term_weights(
    texts: pa.Array, term_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and weight of each distinct term in each text."""
    words = split_words(texts)
    word_hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.bounds)
    words_remaining = words.bounds[row_indices + 1] - np.arange(len(word_hashes))
    term_hashes = word_hashes
    for offset in range(1, term_words):
        term_hashes = combine_hashes(
            term_hashes, np.roll(word_hashes, -offset) * (offset < words_remaining)
        )
    keys = np.sort(
        row_indices.astype(np.uint64) << _TERM_BITS
        | term_hashes >> (LANE_BITS - _TERM_BITS)
    )
    key_offsets = run_offsets(keys)
    distinct_keys = keys[key_offsets[:-1]]
    row_indices = (distinct_keys >> _TERM_BITS).astype(np.int64)
    weights = np.frexp(np.diff(key_offsets))[1].astype(float)
    weights[run_offsets(row_indices)[:-1]] += 0.5
    return row_indices, distinct_keys & (2**_TERM_BITS - 1), weights


def _hash_sign_bits(term_hashes: np.ndarray, lane: int) -> np.ndarray:
    """Generate 64 independent sign bits per term with SplitMix64, using different bits for each lane."""
    increment, multiplier_1, multiplier_2 = _SPLITMIX
    mixed = term_hashes + np.uint64((lane + 1) * increment % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(multiplier_1)
    mixed = (mixed ^ mixed >> 27) * np.uint64(multiplier_2)
    return mixed ^ mixed >> 31


def _vote(
    sign_bits: np.ndarray, weights: np.ndarray, row_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return one long per text by weighted majority vote. Weights are summed per byte value to avoid unpacking bits."""
    bin_offsets, votes = row_indices * 256, []
    for byte in sign_bits.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T:
        votes.append(
            np.bincount(bin_offsets + byte, weights, n_texts * 256).reshape(
                n_texts, 256
            )
            @ _SIGNS_OF_BYTE
        )
    return (
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )
