"""Prepare a corpus for language model training: filter, deduplicate, score, tokenize and store.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have ``doc_id`` and ``text`` columns. Null text is treated as an empty string, and
  text is always processed in full, without truncation.
- Operators that add columns return one row per input row, including duplicates and null IDs.
  Other columns pass through unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""
