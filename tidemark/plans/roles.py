"""Continue a chain of runs under new column roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col, internal
from tidemark.functions.compare import value_of
from tidemark.operators.align import UPDATE
from tidemark.operators.history import run_order, run_table
from tidemark.plans.capture import CaptureResult, capture_chain, read_chain_changes, read_chain_states
from tidemark.spec import ChangeSpec, RoleError


def capture_with_new_roles(
    snapshots: DataFrame, old: ChangeSpec, new: ChangeSpec, root: str, first_run, order_col: str = "extract_id", **options
) -> list[CaptureResult]:
    """A chain whose runs from ``first_run`` on follow the roles ``new``, those before it ``old``.

    Stored rows hold every declared column whatever its role, so the first run
    under the new roles compares with the state that the old ones left.  Columns and keys must stay the same.
    """
    if old.columns != new.columns or old.key_columns != new.key_columns:
        raise RoleError("new roles may move columns between compared and ignored only")
    runs = run_order(snapshots, order_col)
    before, after = [r for r in runs if r < first_run], [r for r in runs if r >= first_run]
    results = capture_chain(snapshots, old, root, order_col, runs=before, **options)
    return results + capture_chain(snapshots, new, root, order_col, runs=after, previous_run=before[-1] if before else None, **options)


def changes_with_reason(snapshots: DataFrame, old: ChangeSpec, root: str, results: list[CaptureResult], order_col: str = "extract_id") -> DataFrame:
    """The chain's change rows; ``new_roles_only`` marks updates that the roles ``old`` would not have reported."""
    spark = snapshots.sparkSession
    changes = read_chain_changes(spark, root, results, order_col)
    order = run_table(snapshots, order_col, [r.run_id for r in results]).select(order_col, internal("prev"))
    key, value = internal("key"), internal("value")

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({key: F.struct(*[col(k) for k in old.key_columns]), value: value_of(df, old.compared_columns)})

    stored = keyed(read_chain_states(spark, root, results, order_col)).select(col(order_col).alias(internal("run")), F.col(key).alias(internal("stored_key")), F.col(value).alias(internal("stored_value")))
    updates = keyed(changes.where(F.col("change_type") == UPDATE)).join(order, order_col)
    same_row = (F.col(internal("prev")) == F.col(internal("run"))) & (F.col(key) == F.col(internal("stored_key")))
    updates = updates.join(stored, same_row).withColumn("new_roles_only", F.col(value).eqNullSafe(F.col(internal("stored_value"))))
    others = changes.where(F.col("change_type") != UPDATE).withColumn("new_roles_only", F.lit(False))
    return others.unionByName(updates.select(*[col(c) for c in others.columns]))
