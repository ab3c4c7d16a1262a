"""Column expressions: digests, legacy state names and value comparison."""

from tidemark.functions.columns import col, internal
from tidemark.functions.compare import comparable, same_values, utc_instant, value_of
from tidemark.functions.digest import add_fingerprints, digest, joined_text, strip_fingerprints
from tidemark.functions.naming import from_state_layout, state_name_column, to_state_layout

__all__ = [
    "add_fingerprints",
    "col",
    "comparable",
    "digest",
    "from_state_layout",
    "internal",
    "joined_text",
    "same_values",
    "state_name_column",
    "strip_fingerprints",
    "to_state_layout",
    "utc_instant",
    "value_of",
]
