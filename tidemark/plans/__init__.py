"""Jobs: one capture run, chains of runs, and where they keep their outputs."""

from tidemark.plans.capture import (
    CaptureResult,
    MissingStateError,
    TruncatedSnapshotError,
    capture,
    capture_chain,
    changes_path,
    read_chain_changes,
    read_chain_states,
    state_path,
)
from tidemark.plans.legacy import export_legacy_state, import_legacy_state, read_legacy_state
from tidemark.plans.workspace import new_job_folder, shared_folder

__all__ = [
    "CaptureResult",
    "MissingStateError",
    "TruncatedSnapshotError",
    "capture",
    "capture_chain",
    "changes_path",
    "export_legacy_state",
    "import_legacy_state",
    "read_legacy_state",
    "new_job_folder",
    "read_chain_changes",
    "read_chain_states",
    "shared_folder",
    "state_path",
]
