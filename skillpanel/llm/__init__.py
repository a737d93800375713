"""Operators that turn raw documents into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``; vectors have a ``vec_id``. Unless documented
otherwise, an operator returns one row per input row, passes all other columns through unchanged,
and overwrites any input column with the same name as an output column. A *word* is a sequence of
characters other than space, tab, LF, VT, FF and CR.

Nothing else in the library depends on this package.
"""
