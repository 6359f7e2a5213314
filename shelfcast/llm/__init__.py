"""Operators that prepare text for training language models.

Each operator takes DataFrames and returns a DataFrame. Unless documented otherwise, it preserves
all input rows and adds output columns. An output column overwrites any input column with the same
name; all other columns pass through unchanged, regardless of their names.

Nothing else in the library depends on this package.
"""
