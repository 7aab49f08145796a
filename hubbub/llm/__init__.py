"""Operators that turn raw text into training data for language models.

Nothing else in Hubbub imports this package. Its operators take and return DataFrames, and
:mod:`hubbub.llm.queries` applies each of them to the tables in a data directory.
"""

from hubbub.session import register_module_by_value

register_module_by_value(__name__)
