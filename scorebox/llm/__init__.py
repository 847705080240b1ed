"""Operators that prepare a text corpus for training a language model.

They take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless an
operator states otherwise, null text is treated as empty, ids may be null or duplicated, and every
input row produces a result. Reports have a fixed schema and ignore extra input columns. The
``without_*`` filters preserve all input columns, regardless of their names.

Nothing else in the library depends on this subpackage.
"""
