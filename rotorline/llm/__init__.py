"""Operators that turn a corpus of documents into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never
  truncated, regardless of length.
- Ids and whole rows may be null or duplicated. Each input row produces one output row unless the
  operator's purpose is to drop or repeat rows.
- Empty input produces an empty result with the usual schema.
- Other columns pass through, regardless of name. An input column with the same name as an output
  column is overwritten.
- Intermediate results are written to the cluster's shared folder, so they survive executor loss.
"""
