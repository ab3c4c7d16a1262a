"""Apply change sets to a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col, internal
from tidemark.operators.align import DELETE


def _key(columns: Sequence[str]):
    return F.struct(*[col(k).alias(k) for k in columns])


def apply_changes(target: DataFrame, change_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge one change set into a table: upsert inserts and updates, remove deletes.

    ``change_rows`` has ``change_type`` and the table's columns, at most one row
    per key.  Keys without a change row keep their row.  Applying the same
    change set twice gives the same table.  One anti join and a union, no full
    outer join: only the changed keys are shuffled against the table.
    """
    columns = [c for c in target.columns]
    changed = change_rows.select(_key(keys).alias(internal("ck")))
    kept = target.join(changed, _key(keys) == F.col(internal("ck")), "left_anti")
    upserts = change_rows.where(F.col("change_type") != DELETE).select(*[col(c) for c in columns])
    return kept.unionByName(upserts)


def replay_changes(change_rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rebuild a table from an empty start by applying change sets in ``order_col`` order.

    The last change of each key decides: an insert or update leaves its row, a
    delete leaves nothing.  One aggregation by key, no loop over the runs.
    """
    values = [c for c in change_rows.columns if c not in ("change_type", order_col)]
    last = (
        change_rows.groupBy(_key(keys).alias(internal("k")))
        .agg(
            F.max_by(
                F.struct(F.col("change_type").alias("change_type"), F.struct(*[col(c) for c in values]).alias("r")),
                col(order_col),
            ).alias(internal("last"))
        )
    )
    return last.where(F.col(internal("last") + ".change_type") != DELETE).select(internal("last") + ".r.*")
