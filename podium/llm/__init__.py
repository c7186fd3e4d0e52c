"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame (or
to files), and a ``run_<name>(spark, root)`` function that applies it to the
whole table it is meant for under ``root``.
"""
