"""Align a snapshot with stored rows by key and classify each key.

``align`` is the one full outer join of a capture run.  The per-class
functions answer a single question with a cheaper join (anti, semi or inner)
so that the optimizer reads only what that class needs.

Two ways to compare:

* ``"exact"`` (default): keys match when every key column is equal or both are
  NULL; a stored key is updated when a compared value differs by value.
* ``"digest"``: rows match and compare by the legacy digests ``keyhash`` and
  ``nonkeyhash`` (see :mod:`tidemark.functions.digest`), bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col, internal
from tidemark.functions.compare import value_of
from tidemark.functions.digest import KEY_DIGEST, VALUE_DIGEST, add_fingerprints
from tidemark.spec import ChangeSpec

INSERT, UPDATE, DELETE, UNCHANGED = "insert", "update", "delete", "unchanged"
CHANGE_TYPES = (INSERT, UPDATE, DELETE, UNCHANGED)
COMPARE_MODES = ("exact", "digest")


def row_columns(spec: ChangeSpec, compare: str) -> list[str]:
    """Columns of a stored row: the declared ones, plus the digests in digest mode."""
    return list(spec.columns) + ([KEY_DIGEST, VALUE_DIGEST] if compare == "digest" else [])


def prepare(df: DataFrame, spec: ChangeSpec, compare: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, then the declared columns in order, with digests recomputed in digest mode."""
    if compare not in COMPARE_MODES:
        raise ValueError(f"compare must be one of {COMPARE_MODES}")
    rows = df.select(*[col(c) for c in (*keep, *spec.columns)])
    return add_fingerprints(rows, spec) if compare == "digest" else rows


def match_key(df: DataFrame, spec: ChangeSpec, compare: str) -> Column:
    """The row identity: a struct of the key columns (NULL parts equal) or the key digest."""
    if compare == "digest":
        return F.struct(col(KEY_DIGEST).alias(KEY_DIGEST))
    return F.struct(*[col(k).alias(k) for k in spec.key_columns])


def match_value(df: DataFrame, spec: ChangeSpec, compare: str) -> Column:
    """What is compared between runs: the compared columns or the value digest."""
    if compare == "digest":
        return col(VALUE_DIGEST)
    return value_of(df, spec.compared_columns)


def _side(df: DataFrame, spec: ChangeSpec, compare: str, tag: str) -> DataFrame:
    keyed = internal("key") in df.columns
    rows = prepare(df, spec, compare, keep=(internal("key"),) if keyed else ())
    key = F.col(internal("key")) if keyed else match_key(rows, spec, compare)
    return rows.select(
        key.alias(internal(tag + "k")),
        match_value(rows, spec, compare).alias(internal(tag + "v")),
        F.struct(*[col(c).alias(c) for c in row_columns(spec, compare)]).alias(internal(tag + "row")),
    )


def align(old: DataFrame, new: DataFrame, spec: ChangeSpec, compare: str = "exact") -> DataFrame:
    """Full outer join of stored rows and snapshot rows on the key.

    Returns the key columns, ``old`` and ``new`` structs of the whole rows (NULL
    for an absent side) and ``change_type``: ``insert`` (key only in new),
    ``delete`` (only in old), ``update`` (a compared value differs) or
    ``unchanged``.  Both inputs should hold distinct rows with unique keys;
    otherwise m new and n stored rows of one key give m*n pairs.
    """
    o, n = _side(old, spec, compare, "o"), _side(new, spec, compare, "n")
    ok, nk, orow, nrow = internal("ok"), internal("nk"), internal("orow"), internal("nrow")
    joined = n.join(o, F.col(nk) == F.col(ok), "full_outer")
    change = (
        F.when(F.col(orow).isNull(), F.lit(INSERT))
        .when(F.col(nrow).isNull(), F.lit(DELETE))
        .when(F.col(internal("nv")).eqNullSafe(F.col(internal("ov"))), F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATE))
    )
    keys = [F.coalesce(F.col(nrow)[k], F.col(orow)[k]).alias(k) for k in spec.key_columns]
    return joined.select(*keys, F.col(orow).alias("old"), F.col(nrow).alias("new"), change.alias("change_type"))


def initial_pairs(new: DataFrame, spec: ChangeSpec, compare: str = "exact") -> DataFrame:
    """Pairs of a first run with no stored state: every row is an insert; no join."""
    rows = prepare(new, spec, compare)
    empty = F.lit(None).cast(rows.select(F.struct(*[col(c) for c in rows.columns])).schema[0].dataType)
    return rows.select(
        *[col(k) for k in spec.key_columns],
        empty.alias("old"),
        F.struct(*[col(c).alias(c) for c in rows.columns]).alias("new"),
        F.lit(INSERT).alias("change_type"),
    )


def _row_of(pairs: DataFrame) -> Column:
    return F.when(F.col("change_type").isin(DELETE, UNCHANGED), F.col("old")).otherwise(F.col("new"))


def changes(pairs: DataFrame) -> DataFrame:
    """Change rows: inserts and updates with the new row, deletes with the stored row."""
    return pairs.where(F.col("change_type") != UNCHANGED).select("change_type", _row_of(pairs).alias("r")).select(
        "change_type", "r.*"
    )


def next_state(pairs: DataFrame) -> DataFrame:
    """State after the run: new rows for inserts and updates, stored rows for unchanged keys."""
    return pairs.where(F.col("change_type") != DELETE).select(_row_of(pairs).alias("r")).select("r.*")


def new_image(pairs: DataFrame) -> DataFrame:
    """The snapshot side of each pair that has one, as flat columns."""
    return pairs.where(F.col("new").isNotNull()).select("new.*")


def old_image(pairs: DataFrame) -> DataFrame:
    """The stored side of each pair that has one, as flat columns."""
    return pairs.where(F.col("old").isNotNull()).select("old.*")


def change_counts(pairs: DataFrame) -> DataFrame:
    """Number of keys per change class (classes without keys give no row)."""
    return pairs.groupBy("change_type").agg(F.count(F.lit(1)).alias("keys"))


def nonempty_classes(pairs: DataFrame) -> DataFrame:
    """Four rows, one per change class, telling whether the class has any key."""
    flags = pairs.agg(*[F.max(F.col("change_type") == F.lit(t)).alias(t) for t in CHANGE_TYPES])
    stacked = ", ".join(f"'{t}', coalesce(`{t}`, false)" for t in CHANGE_TYPES)
    return flags.selectExpr(f"stack({len(CHANGE_TYPES)}, {stacked}) as (change_type, has_rows)")


def inserted_rows(old: DataFrame, new: DataFrame, spec: ChangeSpec, compare: str = "exact") -> DataFrame:
    """Snapshot rows whose key is not stored (an anti join reading only stored keys)."""
    n = prepare(new, spec, compare)
    o = _side(old, spec, compare, "o").select(internal("ok"))
    return n.join(o, match_key(n, spec, compare) == F.col(internal("ok")), "left_anti")


def deleted_rows(old: DataFrame, new: DataFrame, spec: ChangeSpec, compare: str = "exact") -> DataFrame:
    """Stored rows whose key is missing from the snapshot, with their stored values."""
    o = prepare(old, spec, compare)
    n = _side(new, spec, compare, "n").select(internal("nk"))
    return o.join(n, match_key(o, spec, compare) == F.col(internal("nk")), "left_anti")


def _matched(old: DataFrame, new: DataFrame, spec: ChangeSpec, compare: str, keep: str, equal: bool) -> DataFrame:
    o, n = _side(old, spec, compare, "o"), _side(new, spec, compare, "n")
    same = F.col(internal("nv")).eqNullSafe(F.col(internal("ov")))
    joined = n.join(o, (F.col(internal("nk")) == F.col(internal("ok"))) & (same if equal else ~same), "inner")
    return joined.select(internal(keep + "row") + ".*")


def updated_rows(old: DataFrame, new: DataFrame, spec: ChangeSpec, compare: str = "exact") -> DataFrame:
    """Snapshot rows whose stored key has a different compared value (new values)."""
    return _matched(old, new, spec, compare, "n", equal=False)


def unchanged_rows(old: DataFrame, new: DataFrame, spec: ChangeSpec, compare: str = "exact") -> DataFrame:
    """Stored rows whose key and compared values are unchanged (stored values kept)."""
    return _matched(old, new, spec, compare, "o", equal=True)


__all__ = [
    "CHANGE_TYPES",
    "DELETE",
    "INSERT",
    "UNCHANGED",
    "UPDATE",
    "align",
    "change_counts",
    "changes",
    "deleted_rows",
    "initial_pairs",
    "inserted_rows",
    "new_image",
    "next_state",
    "nonempty_classes",
    "old_image",
    "unchanged_rows",
    "updated_rows",
]
