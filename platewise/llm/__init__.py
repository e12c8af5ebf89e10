"""Operators that prepare a text corpus for training language models.

They take a table of documents with ``doc_id`` and ``text``. Other columns may have any name and are
passed through by operators that return documents, unless an output column of the same name overwrites them.
"""
