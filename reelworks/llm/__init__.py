"""Operators that turn a text corpus into training data for language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Operators that add columns preserve the input columns,
overwriting any that share a name with an output column. Some operators scan their input twice, so the input must be
deterministic (for example, a stored table).
"""
