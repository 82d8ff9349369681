"""Count-based text quality statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytables.llm.arrays import offsets_to_row_indices, row_sums, run_offsets
from skytables.llm.words import (
    WHITE_SPACE,
    Words,
    as_bytes,
    combine_hashes,
    split_words,
    window_hashes,
)
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# In UTF-8, every byte outside this range starts a code point.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. All are 0 for a null text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by any
    n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """
    raw_texts = as_bytes(texts).to_pylist()
    words = split_words(texts, lower=False)
    return {
        "n_words": words.counts,
        "word_chars": count_bytes(
            raw_texts,
            bytes(range(256)).translate(None, WHITE_SPACE + _CONTINUATION_BYTES),
        ),
        "n_symbols": count_bytes(raw_texts, SYMBOLS),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in raw_texts], np.int64
        ),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
    }


def count_bytes(texts: list[bytes], target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that appear in ``target_bytes``."""
    ignored_bytes = bytes(range(256)).translate(None, target_bytes)
    return np.array(
        [len(text.translate(None, ignored_bytes)) for text in texts], np.int64
    )


def count_words_matching(words: Words, pattern: str) -> np.ndarray:
    """Count the words in each text that contain a regex match. The regex is evaluated once per distinct word."""
    matches = pc.match_substring_regex(words.vocabulary.view(pa.string()), pattern)
    return row_sums(matches.to_numpy(zero_copy_only=False)[words.ids], words.bounds)


def get_non_blank_lines(text: bytes) -> list[bytes]:
    """Return the non-blank lines of a text."""
    return [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]


def _count_duplicate_lines(text: bytes) -> int:
    lines = get_non_blank_lines(text)
    return len(lines) - len(set(lines))


def _count_words_in_repeated_ngrams(words: Words) -> np.ndarray:
    word_keys = np.random.default_rng(0).integers(
        2**64, size=len(words.vocabulary), dtype=np.uint64
    )
    ngram_hashes = window_hashes(word_keys[words.ids], REPEAT_WINDOW)
    row_indices = offsets_to_row_indices(words.bounds)
    starts = np.flatnonzero(
        row_indices[: len(ngram_hashes)] == row_indices[REPEAT_WINDOW - 1 :]
    )
    keys = combine_hashes(ngram_hashes[starts], row_indices[starts].astype(np.uint64))
    order = np.argsort(keys)
    ngram_counts = np.diff(run_offsets(keys[order]))
    repeated_starts = starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    is_covered = np.zeros(len(row_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return row_sums(is_covered, words.bounds)
