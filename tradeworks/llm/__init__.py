"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a corpus folder.  Nothing else in the library depends on this
subpackage.
"""
