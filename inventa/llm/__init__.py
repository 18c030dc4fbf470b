"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames.  Nothing else in the package
imports this subpackage.
"""
