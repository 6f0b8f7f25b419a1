"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text`` and, unless documented otherwise, returns every
input row with result columns added. All operators follow these conventions:

- Null text is treated as an empty string. Rows with a null ``doc_id`` are processed normally.
- Documents are never truncated, so each must fit in a single task's memory.
- Duplicate rows are preserved and get identical results.
- Empty input produces an empty result with the usual schema.
- Other columns are passed through, unless a result column of the same name overwrites them.

The rest of the library does not depend on this package.
"""
