"""Tokenize Arrow batches of text into words without allocating a Python object per word.

Separators are ASCII, so tokenization works directly on UTF-8 bytes. A null text yields no words. Texts are never
split across chunks, so a task needs memory of some tens of times the size of its longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from skytables.llm.arrays import lengths_to_offsets, slice_by_budget
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches a word delimited by WHITE_SPACE.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process this much text at a time, which bounds memory use regardless of batch size.
CHUNK_BYTES = 2 * 1024**2

_LOWER_CASE = bytes(range(256)).lower()
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, stable across batches."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[self.ids]


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.binary()).fill_null(b"")


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts into words on any byte in ``separators``. ``lower`` lowercases ASCII letters only."""
    texts = as_bytes(texts)
    raw = b"".join(texts.to_numpy(zero_copy_only=False))
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:])
    offsets = lengths_to_offsets(ends - starts + 1).astype(np.int32)
    word_bytes = raw.translate(_LOWER_CASE if lower else None, separators)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
    )
    encoded = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence prefix with the hash of its next element."""
    mixed = prefix_hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += next_hashes
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window (n-gram) of ``width`` words."""
    n_windows = max(len(hashes) - width + 1, 0)
    state = hashes[:n_windows]
    for offset in range(1, width):
        state = combine_hashes(state, hashes[offset : offset + n_windows])
    return state


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of up to roughly ``max_bytes``."""
    # Workers are reused across stages, and Arrow's pool would otherwise retain memory freed by earlier batches.
    pa.default_memory_pool().release_unused()
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts. ``func`` must return one value per text."""

    def compute_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk]) for chunk in text_chunks(texts, chunk_bytes)]
        return pa.concat_arrays(results or [func(texts)])

    return F.arrow_udf(compute_in_chunks, return_type)
