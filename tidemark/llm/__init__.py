"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and process each document in full, without truncation.
Per-document operators add columns, overwriting any with the same name. Cross-document operators ignore other columns
and return a DataFrame keyed by ``doc_id``. Empty input produces empty output.
"""
