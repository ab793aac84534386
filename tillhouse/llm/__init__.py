"""Operators that turn a corpus into training data for language models. Nothing else in the library imports them.

Input DataFrames have an integer ``doc_id`` and a string ``text``, either of which may be null or duplicated.
Operators that add columns to their input preserve all existing columns, regardless of name, except that an
output column overwrites an input column of the same name.
"""
