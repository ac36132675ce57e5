"""Operators that turn crawled pages and documents into training data for language models.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and invalid UTF-8 bytes as replacement characters.
- Texts are never split. A task needs memory for a bounded batch and for its longest text.
- Every input row gets a result, including rows with null IDs and duplicate rows.
- Empty input produces an empty result with the usual schema.
- Only the documented columns are read, so others may have any name. Filters pass them through.
"""
