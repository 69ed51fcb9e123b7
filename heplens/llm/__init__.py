"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage.  Every operator takes a
DataFrame of documents plus column names and returns a DataFrame with its own
fixed columns, so extra columns of the input can never clash with them.
"""
