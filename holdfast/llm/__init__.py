"""Operators that turn a table of documents into training data for language models.

Inputs have an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null text is treated as empty,
IDs may be null or duplicated, each input row produces one output row, empty input produces empty output, and other
columns are ignored regardless of name. Operators that filter or repeat documents return the input columns unchanged.
"""
