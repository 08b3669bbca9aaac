"""Corpus preparation for language model training: scanning, filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. In addition
to the behaviour in their own docstrings, they all follow these rules:

- Null text is treated as empty, and text is always processed in full.
- An empty input produces an empty result.
- Extra columns never affect an operator, regardless of their names. Operators that return input
  rows pass those columns through, overwriting one only if they add a column with the same name.

Nothing else in the library depends on this package.
"""
