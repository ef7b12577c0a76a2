"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Both are
nullable, IDs and entire rows may be duplicated, and the table may be empty. Extra columns are always safe: operators
that pass input columns through overwrite any whose names collide with their output columns.
"""
