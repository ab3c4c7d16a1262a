"""Every capture run over a sequence of snapshots, computed in one pass.

Chaining runs one after the other reads and rewrites the whole state once per
snapshot.  The chain has a closed form instead: after run ``n`` a key is stored
exactly when it is in snapshot ``n``, with snapshot ``n``'s key and compared
values; only its ignored values can be older.  They come from the run that
last inserted or updated the key, and such a run starts every stretch of
consecutive snapshots holding the key.  So one shuffle by key and one sort by
snapshot order give every run's changes and states: a window looks at the
key's row in the previous snapshot (insert, update or unchanged), at whether
the key survives into the next snapshot (delete), and carries the last
inserted or updated row forward as the stored row.

A key holds at most one distinct row per snapshot, so no window partition
grows with the data beyond the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.functions.columns import col, internal
from tidemark.functions.digest import KEY_DIGEST
from tidemark.operators.align import DELETE, INSERT, UNCHANGED, UPDATE, match_value, prepare, row_columns
from tidemark.operators.dedupe import DUPLICATE_KEY_MESSAGE
from tidemark.spec import ChangeSpec


def run_order(df: DataFrame, order_col: str) -> list:
    """Distinct snapshot ids in ascending order, one per snapshot taken."""
    ids = [r[0] for r in df.select(col(order_col)).distinct().orderBy(order_col).collect()]
    if any(i is None for i in ids):
        raise ValueError(f"{order_col} is NULL on some rows")
    return ids


def run_table(df: DataFrame, order_col: str, runs: Sequence) -> DataFrame:
    """One row per run: id, 1-based sequence number, previous and next run ids."""
    dtype = df.schema[order_col].dataType
    schema = StructType(
        [
            StructField(order_col, dtype, False),
            StructField(internal("seq"), IntegerType(), False),
            StructField(internal("prev"), dtype, True),
            StructField(internal("next"), dtype, True),
        ]
    )
    runs = list(runs)
    data = [
        (r, i + 1, runs[i - 1] if i > 0 else None, runs[i + 1] if i + 1 < len(runs) else None)
        for i, r in enumerate(runs)
    ]
    return df.sparkSession.createDataFrame(data, schema)


def change_history(
    rows: DataFrame,
    spec: ChangeSpec,
    order_col: str = "extract_id",
    compare: str = "exact",
    runs: Sequence | None = None,
) -> DataFrame:
    """All runs of a capture chain as events, one per run and key.

    ``rows`` holds the lines of every snapshot with ``order_col`` naming the
    snapshot; lines equal in all columns count once.  The first snapshot in
    ``runs`` order (default: ascending ``order_col``) is an initial load.

    Output columns: ``order_col`` (the run), ``run_seq`` (1 for the first run),
    ``change_type`` (insert, update, delete or unchanged), the key columns,
    ``old`` (stored row before the run; NULL for inserts), ``new`` (the
    snapshot's row; NULL for deletes), ``stored`` (stored row after the run;
    NULL for deletes) and ``prior`` (the key's row in the previous snapshot,
    NULL when it was absent there).  Row structs hold all declared columns, plus the digests
    in digest mode.  A key with two different rows in one snapshot fails the
    evaluation.
    """
    if runs is None:
        runs = run_order(rows, order_col)
    else:
        rows = rows.where(col(order_col).isin(list(runs)))
    data = prepare(rows, spec, compare, keep=(order_col,))
    names = row_columns(spec, compare)
    key_names = [KEY_DIGEST] if compare == "digest" else list(spec.key_columns)
    keys = [col(c) for c in key_names]

    # One shuffle by key and one sort serve the search for copies and all windows.
    v, row, other = internal("v"), internal("row"), internal("other")
    content = F.struct(*[col(c).alias(c) for c in names])
    d = data.repartition(*keys).groupBy(*keys, col(order_col)).agg(F.min(content).alias(row), F.max(content).alias(other))
    clash = F.raise_error(F.concat(F.lit(DUPLICATE_KEY_MESSAGE), F.to_json(F.struct(*keys))))
    d = d.where(F.when(~F.col(row).eqNullSafe(F.col(other)), clash).otherwise(F.lit(True)))
    d = d.join(F.broadcast(run_table(rows, order_col, runs)), order_col)
    d = d.select("*", *[F.col(row)[c].alias(c) for c in names if c not in key_names])
    run_columns = [internal("seq"), internal("prev"), internal("next")]
    d = d.select(col(order_col), *run_columns, *keys, match_value(d, spec, compare).alias(v), row)

    w = Window.partitionBy(*keys).orderBy(col(order_col))
    seen_before = F.lag(col(order_col)).over(w)
    kind = (
        F.when(seen_before.isNull() | (seen_before != F.col(internal("prev"))), F.lit(INSERT))
        .when(F.lag(F.col(v)).over(w).eqNullSafe(F.col(v)), F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATE))
    )
    kind_col = internal("kind")
    prior = F.when(seen_before.eqNullSafe(F.col(internal("prev"))), F.lag(F.col(row)).over(w))
    d = d.select(
        "*",
        kind.alias(kind_col),
        F.lead(col(order_col)).over(w).alias(internal("after")),
        prior.alias(internal("prior")),
    )

    started = F.when(F.col(kind_col) != UNCHANGED, F.col(row))
    stored = F.last(started, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.last(started, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    d = d.select("*", stored.alias(internal("stored")), before.alias(internal("before")))

    row_type = d.schema[row].dataType
    no_row = F.lit(None).cast(row_type)
    present = F.struct(
        col(order_col).alias("run"),
        F.col(internal("seq")).alias("run_seq"),
        F.col(kind_col).alias("change_type"),
        F.when(F.col(kind_col) != INSERT, F.col(internal("before"))).otherwise(no_row).alias("old"),
        F.col(row).alias("new"),
        F.col(internal("stored")).alias("stored"),
        F.col(internal("prior")).alias("prior"),
    )
    nxt = F.col(internal("next"))
    vanishes = nxt.isNotNull() & (F.col(internal("after")).isNull() | (F.col(internal("after")) != nxt))
    gone = F.when(
        vanishes,
        F.struct(
            nxt.alias("run"),
            (F.col(internal("seq")) + 1).alias("run_seq"),
            F.lit(DELETE).alias("change_type"),
            F.col(internal("stored")).alias("old"),
            no_row.alias("new"),
            no_row.alias("stored"),
            F.col(row).alias("prior"),
        ),
    )
    events = d.select(F.inline(F.filter(F.array(present, gone), lambda e: e.isNotNull())))
    keys = [
        F.when(F.col("change_type") == DELETE, F.col("old")[c]).otherwise(F.col("new")[c]).alias(c)
        for c in spec.key_columns
    ]
    return events.select(
        F.col("run").alias(order_col), "run_seq", "change_type", *keys, "old", "new", "stored", "prior"
    )


def emitted_row() -> Column:
    """The row a change reports: the stored row for deletes and unchanged keys, else the new row."""
    return F.when(F.col("change_type").isin(DELETE, UNCHANGED), F.col("old")).otherwise(F.col("new"))


def history_changes(history: DataFrame, order_col: str = "extract_id") -> DataFrame:
    """Change rows of every run: run id, change_type and the flat row."""
    return (
        history.where(F.col("change_type") != UNCHANGED)
        .select(col(order_col), "change_type", emitted_row().alias("r"))
        .select(col(order_col), "change_type", "r.*")
    )


def state_after(history: DataFrame, run, order_col: str = "extract_id") -> DataFrame:
    """Stored rows after the given run, as flat columns."""
    return (
        history.where((col(order_col) == F.lit(run)) & (F.col("change_type") != DELETE))
        .select("stored.*")
    )
