"""Operators that turn raw documents into training data for language models.

Each takes a DataFrame with an integer `doc_id` and a `text` column, and follows these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null `doc_id` are ignored, since they cannot be identified in the output.
- Extra columns are ignored regardless of their names, unless an operator requires them.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles duplicate rows and ties.
"""
