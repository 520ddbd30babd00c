"""Operators that turn raw documents into training data for language models.

They expect fixed column names: ``doc_id`` (an integer), ``text`` and, where documented, ``lang`` or ``source``.
Unless an operator states otherwise:

- each input row produces one output row, including duplicate rows and rows with a null or non-unique id;
- null text is treated as empty, and text is never truncated;
- empty input produces an empty result with the usual schema;
- other columns are never read, regardless of name. Functions that return documents pass them through unchanged.
"""
