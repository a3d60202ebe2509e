"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Extra columns never
affect results, regardless of their names. A document is identified by both its id and its text, so
ids may be null or duplicated. ``queries`` applies the operators to a directory of Parquet tables.
"""
