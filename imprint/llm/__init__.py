"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a table of texts. ``jobs`` applies them to
the tables ``documents``, ``labels``, ``benchmark`` and ``conversations`` of a
data folder.
"""
