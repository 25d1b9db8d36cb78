"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this subpackage.
"""
