"""Text corpus preparation for LLM training: extract, filter, deduplicate, sanitise and pack.

Operators take DataFrames with the columns listed in their docstrings, usually ``doc_id`` and
``text``, and ignore all other columns. Null text is treated as an empty string. Nothing else in
Lintel imports this package.
"""

from lintel.workers import register_pickle_by_value

register_pickle_by_value(__name__)
