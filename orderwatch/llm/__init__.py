"""Preparing text corpora for language-model training: filters, near-duplicates, mixing, packing.

Nothing else in the library imports this package. Each module holds one operator with a general
interface over DataFrames; ``jobs`` applies them to a folder of corpus tables.
"""
