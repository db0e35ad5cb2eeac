"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame out) and the
thin query that applies it to a whole table. The rest of the library does not use this package.
"""
