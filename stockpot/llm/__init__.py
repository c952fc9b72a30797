"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``, and reads ``lang`` or
``source`` where documented. Unless its docstring says otherwise:

- Null text is treated as an empty string. Text is never truncated.
- Ids may be null or duplicated. Rows with the same id and text are *duplicate rows*: each one
  gets a result, and the results are identical.
- An empty input produces an empty result with the usual schema.
- Extra columns are never read. Where input columns are passed through, an output column
  overwrites an input column of the same name.

Nothing else in the library imports this package.
"""
