"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. See
``documents`` for how they handle edge cases. Nothing else in the library depends on this package.
"""
