"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and column names. Nothing else in the library depends on this package.
"""
