"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer `doc_id` column and a `text` column.
Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Rows are processed independently, so duplicate rows produce duplicate results and a null `doc_id`
  is passed through.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite existing columns of the same name and preserve all others.

Nothing else in the library imports this package.
"""
