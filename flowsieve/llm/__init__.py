"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless documented otherwise, operators treat null text
as empty, invalid UTF-8 as replacement characters, and duplicate rows as separate documents.
Texts are always processed in full. Other columns pass through unchanged, except that a column with the
same name as an output column is overwritten. An empty input produces an empty result.
"""
