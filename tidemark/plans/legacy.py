"""Exchange stored state with deployments that keep the legacy layout.

The legacy layout stores each declared column as ``PCP`` plus its name with
runs of white space and ``, ; { } ( )`` folded to ``_``, followed by
``currentkeyhash`` and ``currentnonkeyhash`` (see :mod:`tidemark.functions.digest`).
Exporting a state version lets a legacy deployment continue the chain;
importing one lets tidemark continue a legacy chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.digest import add_fingerprints, strip_fingerprints
from tidemark.functions.naming import from_state_layout, to_state_layout
from tidemark.plans.capture import state_path
from tidemark.sources.state import write_state
from tidemark.spec import ChangeSpec


def export_legacy_state(state: DataFrame, spec: ChangeSpec, path: str) -> None:
    """Write stored rows (declared columns) in the legacy layout, digests included."""
    rows = strip_fingerprints(state).select(*[f"`{c}`" for c in spec.columns])
    to_state_layout(add_fingerprints(rows, spec), spec).write.mode("overwrite").parquet(path)


def read_legacy_state(spark: SparkSession, path: str, spec: ChangeSpec) -> DataFrame:
    """Rows of a legacy state under the declared names, with ``keyhash`` and ``nonkeyhash``."""
    return from_state_layout(spark.read.parquet(path), spec)


def import_legacy_state(
    spark: SparkSession, path: str, spec: ChangeSpec, root: str, run_id, compare: str = "exact"
) -> str:
    """Store a legacy state as state version ``run_id`` under ``root``; returns its path.

    In digest mode the stored digests are kept with the rows; in exact mode
    only the declared columns are stored.
    """
    rows = read_legacy_state(spark, path, spec)
    if compare != "digest":
        rows = strip_fingerprints(rows)
    target = state_path(root, run_id)
    write_state(rows, target)
    return target
