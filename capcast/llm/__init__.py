"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
and the report over the ``documents`` (or ``conversations``) table built on it.
"""
