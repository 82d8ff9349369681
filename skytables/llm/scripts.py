"""Tokenise text into words that each use a single Unicode script."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytables.llm.arrays import lengths_to_offsets, row_sums
from skytables.llm.words import as_bytes
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Unicode blocks of the major scripts. Letters outside these ranges share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script id 0 is reserved for non-word characters.
N_SCRIPTS = len(SCRIPT_RANGES) + 2


@dataclass(frozen=True)
class ScriptWords:
    """Dictionary-encoded words with their code point spans, plus each distinct word's lowercase form and script."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    spellings: np.ndarray
    spelling_bounds: np.ndarray
    scripts: np.ndarray


class ScriptSplitter:
    """Splits text into single-script runs of letters and combining marks that contain at least one letter."""

    def __init__(self) -> None:
        category_chars = "".join(
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        )[::2]
        categories = np.frombuffer(category_chars.encode(), "S1")
        self._is_letter = categories == b"L"
        self._script = np.where(self._is_letter, N_SCRIPTS - 1, 0).astype(np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in blocks:
                self._script[first : last + 1] = script_id
        self._script *= self._is_letter | (categories == b"M")
        self._lower_case = np.array(
            [ord(chr(code_point).lower()[0]) for code_point in range(0x10000)],
            np.uint32,
        )

    def split(self, chunk: pa.Array) -> ScriptWords:
        """Split a batch of texts into words. Null texts produce no words."""
        texts = [text.decode(errors="replace") for text in as_bytes(chunk).to_pylist()]
        # Surround each text with newlines so that words cannot span text boundaries.
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        text_offsets = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
            + 1
        )
        script_ids = self._script.take(code_points)
        run_starts = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        word_runs = np.flatnonzero(script_ids[run_starts])
        starts = run_starts[word_runs]
        lengths = run_starts[word_runs + 1] - run_starts[word_runs]

        byte_offsets = (code_points.itemsize * lengths_to_offsets(lengths)).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(code_points.compress(script_ids > 0)),
        ]
        words = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        encoded = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
        vocab_code_points = np.frombuffer(
            b"".join(encoded.dictionary.to_numpy(zero_copy_only=False)), np.uint32
        )
        vocab_offsets = lengths_to_offsets(
            pc.binary_length(encoded.dictionary).to_numpy() // code_points.itemsize
        )

        ids = encoded.indices.to_numpy()
        has_letter = (row_sums(self._is_letter[vocab_code_points], vocab_offsets) > 0)[
            ids
        ]
        ids = ids[has_letter]
        starts = starts[has_letter]
        lengths = lengths[has_letter]
        row_offsets = np.searchsorted(starts, text_offsets)
        return ScriptWords(
            ids,
            row_offsets,
            starts - np.repeat(text_offsets[:-1], np.diff(row_offsets)),
            lengths,
            np.where(
                vocab_code_points < len(self._lower_case),
                self._lower_case.take(vocab_code_points, mode="clip"),
                vocab_code_points,
            ),
            vocab_offsets,
            self._script[vocab_code_points[vocab_offsets[:-1]]],
        )
