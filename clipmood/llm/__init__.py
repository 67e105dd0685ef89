"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
an operator returns one row per input row, with the input columns plus new ones. A new column
replaces an input column of the same name; all other extra columns pass through unchanged. An empty
input produces an empty result with the same output schema.
"""
