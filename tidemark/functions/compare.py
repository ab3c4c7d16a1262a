"""Value comparison of typed columns.

Compared values match when both are NULL or equal by value: numbers and
decimals numerically, text exactly, structs field by field and arrays element
by element in order.  Maps have no equality in Spark, so a map is compared as
its entries sorted by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from tidemark.functions.columns import col


def comparable(name: str, data_type: DataType) -> Column:
    """A form of the column that supports null-safe equality."""
    if isinstance(data_type, MapType):
        return F.array_sort(F.map_entries(col(name)))
    return col(name)


def value_of(df: DataFrame, columns: Sequence[str]) -> Column:
    """One comparable value for the given columns; a constant when there are none."""
    if not columns:
        return F.lit(0)
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[comparable(c, types[c]).alias(c) for c in columns])


def utc_instant(column: Column) -> Column:
    """A wall-clock timestamp without time zone read as a UTC instant, whatever the session time zone."""
    return F.to_timestamp(F.concat(column.cast("string"), F.lit("+00:00")))


def same_values(left: Column, right: Column) -> Column:
    """Null-safe equality: true when both are NULL or equal by value."""
    return left.eqNullSafe(right)
