"""Tests for word tokenisation and shingling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skytables.llm.arrays import slice_by_budget
from skytables.llm.shingles import shingle_sets
from skytables.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.samples import extract_shingles, extract_words

TEXTS = st.lists(st.none() | st.text("abAB É \n\t-_ 😀\x00", max_size=30), max_size=6)


def to_word_lists(words):
    decoded = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    return [decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    sliced = pa.array(["ignored", *texts], pa.string())[1:]
    assert to_word_lists(split_words(sliced)) == [extract_words(text) for text in texts]
    assert to_word_lists(split_words(sliced, lower=False)) == [
        extract_words(text, lower=False) for text in texts
    ]
    alphanumeric_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert to_word_lists(split_words(sliced, NOT_ALPHANUMERIC)) == [
        extract_words(text, alphanumeric_pattern) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    shingles, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    hashed_sets = [
        set(shingles[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]
    reference_sets = [extract_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, reference_sets))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_slices_respect_budget_without_splitting_rows():
    assert list(slice_by_budget(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
