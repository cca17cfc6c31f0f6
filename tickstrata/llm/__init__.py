"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and share these rules:

* Rows with a null ``doc_id`` are dropped.
* Null text is treated as an empty string. Text is never truncated.
* Other columns are never read, so their names and null values have no effect.
* Empty input returns an empty result with the usual schema.

Nothing else in the library imports this package.
"""

from tickstrata.session import register_pickle_by_value

register_pickle_by_value(__name__)
