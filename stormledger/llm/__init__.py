"""Operators that turn a web-scale text corpus into training data for language models.

Operators take DataFrames; ``queries`` binds them to the stored tables. Unless documented otherwise,
they read ``doc_id`` (an integer) and ``text``, treat null text as empty, and return no rows for
empty input. Nothing else in the library imports this package.
"""
