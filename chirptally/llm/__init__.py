"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Its operators follow these conventions:

- Input column names are passed as arguments. An operator that *adds* columns preserves every input
  row and column, except that an output replaces an input column of the same name. An operator that
  returns a new table ignores all but the specified input columns.
- Texts are never truncated. Offsets are zero-based and count code points, and end offsets are
  exclusive. Invalid UTF-8 bytes are decoded as U+FFFD.
- Empty input produces an empty result with the usual schema.
- Results do not depend on input partitioning or task retries.
"""
