"""Operators that preprocess a text corpus for language model training.

Each takes a DataFrame of documents with an integer `doc_id` column and a `text` column, and
follows these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- IDs may be null or duplicated. Each operator documents how it handles those rows.
- Other columns are never read. An output column overwrites any existing column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""
