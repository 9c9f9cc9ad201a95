"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Any columns they add
overwrite input columns of the same name; no other column names are reserved.
"""
