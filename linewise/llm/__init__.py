"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to a ``documents`` table with production parameters.  Nothing outside
this package depends on it.
"""
