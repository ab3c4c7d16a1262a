"""Reading and writing snapshots, change sets and stored state."""

from tidemark.sources.changes import CSV_OPTIONS, read_changes, write_changes
from tidemark.sources.csv import conform, read_snapshot, text_schema
from tidemark.sources.lines import conform_records, csv_records, field_map, malformed, split_fields, well_formed, with_header
from tidemark.sources.state import MissingStateError, open_state, read_state, state_exists, write_state

__all__ = [
    "CSV_OPTIONS",
    "MissingStateError",
    "conform",
    "conform_records",
    "csv_records",
    "field_map",
    "malformed",
    "open_state",
    "read_changes",
    "read_snapshot",
    "read_state",
    "split_fields",
    "state_exists",
    "text_schema",
    "well_formed",
    "with_header",
    "write_changes",
    "write_state",
]
