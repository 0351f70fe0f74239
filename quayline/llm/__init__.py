"""Prepare text for training language models: filter, deduplicate, tokenize and pack it.

Operators take *documents*: any DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and long texts are never truncated.
- Every row is a document, even if its id is null or the row is a duplicate.
- An empty DataFrame produces an empty result.
- Extra columns may have any name. ``with_*`` functions preserve them, but overwrite any that share
  a name with an output column. ``keep_*``, ``drop_*`` and ``remove_*`` functions return exactly
  the input columns. All other functions ignore extra columns.

Nothing else in the library depends on this package.
"""
