"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns DataFrames or
columns; nothing outside this subpackage imports it.
"""
