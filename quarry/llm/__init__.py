"""Preparation of language-model training data: cleaning, deduplication, search and packing.

Every module holds one operator over DataFrames, a ``run_*`` query that applies it
to a whole table, and nothing outside this package imports it.
"""
