"""Training data preparation for language models.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as empty, and long text is never truncated.
* Reports have one row per input row, even when ids are null or duplicated.
* Reports ignore extra columns and filters preserve them, regardless of their names.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
