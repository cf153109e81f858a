"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame, reads only the columns it is told to read and
returns its own columns, so further input columns never clash with its results.
"""
