"""Operators that prepare text for language-model training.

Deduplication, filtering, extraction, sharding, mixing and tokenising of large
document tables.  Each module holds one operator with a general interface over
DataFrames and the job that applies it to a whole table.
"""
