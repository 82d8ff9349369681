"""Subword tokenization with a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard

from skytables.llm.arrays import lengths_to_offsets, concat_ranges
from skytables.llm.words import Words, split_words
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# BPE merges apply to each word separately, including its leading space.
_PRETOKENIZE_PATTERN = " [^ ]*"


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read the subwords from a ``.tiktoken`` rank file, ordered by id. Looks in ``$TOKENIZER_DIR`` by default.

    Executors do not need the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a rank file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return [
        base64.b64decode(subword)
        for subword, _ in sorted(entries, key=lambda entry: int(entry[1]))
    ]


class SubwordEncoder:
    """BPE encoder that lowercases A-Z, prefixes each word with a space and appends an end token to each text."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        ranks = {subword: rank for rank, subword in enumerate(vocabulary)}
        self.end_id = len(vocabulary)
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._starts_word = np.array(
            [subword.startswith(b" ") for subword in vocabulary]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Each distinct word is tokenized only once."""
        return self.encode_words(split_words(texts))

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that are already split into words. See :meth:`encode`."""
        vocab_text = b" ".join(
            [b"", *words.vocabulary.to_numpy(zero_copy_only=False)]
        ).decode(errors="replace")
        vocab_token_ids = self._encoding.encode_to_numpy(
            vocab_text, disallowed_special=()
        )
        starts = np.flatnonzero(self._starts_word[vocab_token_ids])
        lengths = np.diff(starts, append=len(vocab_token_ids))[words.ids]
        ids = vocab_token_ids[concat_ranges(starts[words.ids], lengths)]
        offsets = lengths_to_offsets(lengths)[words.bounds]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def pack_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> pa.Array:
    """Compress each text's token ids into one binary value, which Spark transfers much faster than an array."""
    downcast_ids = ids.astype(np.min_scalar_type(end_id))
    compress = zstandard.ZstdCompressor(1).compress
    return pa.array(
        [
            compress(downcast_ids[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ],
        pa.binary(),
    )


def unpack_ids(
    packed: pa.Array | pa.ChunkedArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the output of :func:`pack_ids` into token ids and per-text offsets."""
    raw = b"".join(map(zstandard.ZstdDecompressor().decompress, packed.to_pylist()))
    ids = np.frombuffer(raw, np.min_scalar_type(end_id))
    return ids, np.append(0, np.flatnonzero(ids == end_id) + 1)
