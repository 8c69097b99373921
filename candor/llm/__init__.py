"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` (an integer) and ``text``.
Other columns are not read, so their names cannot collide with internal ones. Operators that filter or
repeat documents pass all columns through unchanged.
"""
