"""Operators that turn a corpus of documents into training data for a language model.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, all operators follow these rules:

* Null text is treated as an empty string, and input text is never truncated.
* Each row is a separate document, even if its `doc_id` is null or duplicated.
* An empty corpus produces an empty result with the usual schema.
* Extra columns never affect the result. Filters pass them through unchanged; operators that add
  columns overwrite existing columns with the same name.

Nothing outside this package depends on it.
"""
