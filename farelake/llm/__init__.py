"""Preprocessing of text corpora and embeddings for language model training.

Documents are rows with an integer `doc_id` and a `text` column; embeddings are rows with an integer
`vec_id` and an `embedding` column. Operators ignore all other columns, regardless of name, unless
documented to preserve them. No other part of the library depends on this package.
"""
