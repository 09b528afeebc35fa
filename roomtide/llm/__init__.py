"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Its UDFs are pickled by value, so executors need its third-party
dependencies installed but not the package itself.
"""

from roomtide.session import register_pickle_by_value

register_pickle_by_value(__name__)
