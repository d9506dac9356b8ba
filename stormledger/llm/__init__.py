"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer `doc_id` and a `text` column and follows these conventions:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- A null `doc_id` is valid, but non-null ids always take precedence when selecting a document.
- Rows with the same `doc_id` and text are treated as one document and all receive its result.
- Extra columns never affect results, regardless of their names. Empty input produces empty output.

Intermediate tables are written to the shared `spark.checkpoint.dir`, so losing an executor only
reruns tasks from the current step. Nothing else in the library depends on this package.
"""
