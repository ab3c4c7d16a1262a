"""DataFrame-to-DataFrame operators of change capture."""

from tidemark.operators.align import (
    CHANGE_TYPES,
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    align,
    change_counts,
    changes,
    deleted_rows,
    initial_pairs,
    inserted_rows,
    new_image,
    next_state,
    nonempty_classes,
    old_image,
    unchanged_rows,
    updated_rows,
)
from tidemark.operators.dedupe import DuplicateKeyError, distinct_rows, duplicate_keys, guard_unique_keys, unique_key_rows
from tidemark.operators.history import change_history, history_changes, run_order, state_after
from tidemark.operators.merge import apply_changes, replay_changes

__all__ = [
    "CHANGE_TYPES",
    "DELETE",
    "INSERT",
    "UNCHANGED",
    "UPDATE",
    "DuplicateKeyError",
    "align",
    "apply_changes",
    "change_counts",
    "change_history",
    "changes",
    "deleted_rows",
    "distinct_rows",
    "duplicate_keys",
    "guard_unique_keys",
    "history_changes",
    "initial_pairs",
    "inserted_rows",
    "new_image",
    "next_state",
    "nonempty_classes",
    "old_image",
    "replay_changes",
    "run_order",
    "state_after",
    "unchanged_rows",
    "unique_key_rows",
    "updated_rows",
]
