"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

The operators take and return DataFrames; ``queries`` applies them to a directory of tables. They
share the conventions below, with operator-specific edge cases covered in each docstring:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is never truncated, regardless of length.
- Operators that annotate rows return every input row, including duplicates and rows with null IDs.
  Input columns are preserved unless replaced by an output column of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
