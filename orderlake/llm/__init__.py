"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also read
``lang`` and ``source``. Unless documented otherwise:

- Null text is treated as an empty string, and input text is never truncated.
- A ``with_*`` operator returns one row per input row, including duplicates and null ids.
- Other columns pass through, unless an output column with the same name overwrites them.
- Empty input produces an empty DataFrame with the usual output schema.
"""
