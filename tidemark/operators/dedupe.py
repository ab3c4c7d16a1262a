"""Collapse repeated lines and guard key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import col, internal


class DuplicateKeyError(RuntimeError):
    """One key carries two different rows within one snapshot."""


DUPLICATE_KEY_MESSAGE = "key with two different rows: "


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) become one.

    The aggregation combines copies on the map side before the shuffle, so a
    line repeated many times never reaches one task in full.
    """
    return df.distinct()


def guard_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pass distinct rows through, failing evaluation when a key has two rows.

    The check is a window count over the key, evaluated in the same pass as the
    consumer; a key shared by two different rows raises a ``SparkRuntimeException``
    whose message starts with :data:`DUPLICATE_KEY_MESSAGE`.  The rows gain the
    key as a struct column (``_tm_key``), which :func:`tidemark.operators.align`
    joins on directly.
    """
    n, key = internal("n"), internal("key")
    # The key struct stays as a column: the alignment joins on it and reuses this shuffle.
    keyed = rows.withColumn(key, F.struct(*[col(k).alias(k) for k in keys]))
    counted = keyed.withColumn(n, F.count(F.lit(1)).over(Window.partitionBy(key)))
    offending = F.to_json(F.col(key))
    guard = F.when(F.col(n) > 1, F.raise_error(F.concat(F.lit(DUPLICATE_KEY_MESSAGE), offending))).otherwise(F.lit(True))
    return counted.where(guard).drop(n)


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The one distinct row of each key, failing evaluation when a key has two different rows.

    Does the work of :func:`distinct_rows` and :func:`guard_unique_keys` with a single
    shuffle, by key, and one sort after it.  A snapshot often lies in one or two scan tasks, which
    only deal its rows out.  The key stays as the column ``_tm_key``.
    """
    key, first, last = internal("key"), internal("first"), internal("last")
    row = F.struct(*[col(c) for c in df.columns])
    dealt = df.withColumn(key, F.struct(*[col(k).alias(k) for k in keys])).repartition(key)
    grouped = dealt.groupBy(key).agg(F.min(row).alias(first), F.max(row).alias(last))
    clash = F.raise_error(F.concat(F.lit(DUPLICATE_KEY_MESSAGE), F.to_json(F.col(key))))
    guard = F.when(~F.col(first).eqNullSafe(F.col(last)), clash).otherwise(F.lit(True))
    return grouped.where(guard).select(f"{first}.*", key)


def unique_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows of a snapshot whose keys are checked to be unique."""
    return guard_unique_keys(distinct_rows(df), keys).drop(internal("key"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys carried by two or more different rows: key columns and ``rows``."""
    return (
        distinct_rows(df)
        .groupBy(*[col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
