"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Each document is a row with an integer
``doc_id`` and a ``text`` column. See ``README.md`` in this directory for details of the operators.
"""
