"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies the
operators to the tables of a folder.  Nothing else in the library imports this package.
"""
