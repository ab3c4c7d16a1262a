"""Safe references to user column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the helper columns that operators add and remove again.
INTERNAL_PREFIX = "_tm_"


def col(name: str, qualifier: str | None = None) -> Column:
    """Column by exact name; dots, spaces and backticks in the name are literal."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.col(f"{qualifier}.{quoted}" if qualifier else quoted)


def internal(name: str) -> str:
    return INTERNAL_PREFIX + name
