"""Operators that turn raw text corpora into training data for language models.

Each module holds one operator on DataFrames and one job that applies it to
the tables of a data folder (``documents``, ``conversations``, ``pages``,
``benchmark``, ``labels``).
"""
