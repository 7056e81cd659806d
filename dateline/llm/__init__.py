"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with at least ``doc_id`` and ``text`` and returns its rows with
result columns added. A result column overwrites any input column of the same name; all others
pass through. Null text is treated as an empty string, and empty input produces empty output.
"""

from dateline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
