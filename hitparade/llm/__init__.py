"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns one; ``jobs`` holds the ready-made
jobs over stored tables.
"""
