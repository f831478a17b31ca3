"""Operators for preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames.  Nothing else in the
library imports this subpackage.
"""
