"""Preparation of text corpora for training language models.

The operators filter, deduplicate, mix, count and pack documents. A document is a row with an
integer id and a text, by default in the columns ``doc_id`` and ``text``. All operators treat null
text as empty, sort null ids last, and overwrite input columns that share a name with a result
column. Nothing else in the library depends on this package.
"""
