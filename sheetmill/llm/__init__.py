"""Operators that prepare a text corpus for training a language model.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and
return its rows with additional columns. An input column with the same name as an added column is
overwritten; all others pass through unchanged, regardless of name. Empty input produces an empty
result. A *word* is a run of characters other than ASCII whitespace, and null text has no words.

Nothing else in the library depends on this package.
"""
