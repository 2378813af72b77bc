"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators handle edge cases the same way:

* Null text is treated as empty. Each text is processed whole, so task memory scales only with the
  longest text.
* Ids may be null or duplicated. Reports have one row per input row. When one of several rows is
  selected, it is one with the smallest id, with nulls sorted last.
* Reports ignore extra columns and filters pass them through unchanged, regardless of their names.
* Empty input produces an empty DataFrame with the usual schema.
"""
