"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, null text is treated as empty, texts are never truncated, empty input
produces empty output, and other columns are never read. Operators that pass their input columns
through overwrite any that share a name with a column they add.
"""
