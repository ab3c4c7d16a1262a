"""Change data capture from full table snapshots, on Spark DataFrames."""

from tidemark.operators import align, change_history, changes, history_changes, next_state, state_after
from tidemark.plans import capture, capture_chain
from tidemark.sources import read_snapshot, read_state
from tidemark.spec import ChangeSpec, spec_from_roles

__all__ = [
    "ChangeSpec",
    "align",
    "capture",
    "capture_chain",
    "change_history",
    "changes",
    "history_changes",
    "next_state",
    "read_snapshot",
    "read_state",
    "spec_from_roles",
    "state_after",
]
