"""Generic DataFrame operators: cleaning, windows, profiling, evaluation and models.

Operators know nothing about racing; they take column names as parameters.
"""
