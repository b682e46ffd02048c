"""Operators that turn a table of raw documents into training data for language models.

Every operator takes a DataFrame with the columns ``doc_id`` (an integer) and ``text``. All of them
handle edge cases the same way:

- A word is a sequence of characters other than space, tab and the ASCII line breaks.
- Null text is treated as an empty string. Texts are always processed whole, so task memory scales
  with the longest text, never with the size of the table.
- Null ids sort last. Ids need not be unique: rows with the same id are distinguished and ordered
  by a hash of their text. Rows with the same id and text are called duplicate rows.
- Columns that an operator does not reference are never read, regardless of their names. Functions
  that return the documents themselves pass those columns through unchanged.
- Empty input yields an empty result with the usual schema.

Operators may scan their input more than once, so it must be deterministic: the same rows in the
same order on every scan, as with a stored table.
"""
