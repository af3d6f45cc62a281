"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Input text is never truncated.
- Ids are integers and may be null or duplicated; each operator documents how it handles those cases.
- Added columns overwrite input columns of the same name. All other columns are unchanged.
- Empty input produces an empty result with the usual schema.
- Reused intermediate results are staged in shared storage, so losing an executor only reruns that executor's tasks.
"""
