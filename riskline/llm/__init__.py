"""Preparing text corpora for language-model training.

Each module holds one operator that works on any DataFrame with an id column
and a text column; ``jobs`` applies them to the tables of a data folder.
"""
