"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame with its own columns
only, so extra input columns, whatever their names, never clash with results.
"""
