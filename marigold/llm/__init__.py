"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and
the query that applies it to the tables of a data folder (``documents``,
``pages``, ``benchmark``, ``labels``). Nothing outside this package uses it.
"""
