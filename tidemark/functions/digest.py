"""Row digests compatible with the legacy change-capture state.

The legacy tool identifies a row by the MD5 of its key values and detects a
change by the MD5 of its compared values.  Values are joined in declared order
with no separator and a missing value is written as the four letters ``null``,
so ``("1", "23")`` and ``("12", "3")`` share a digest, as do NULL and the text
``null``.  Digests are lower-case hexadecimal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col
from tidemark.spec import ChangeSpec

# How the legacy digest spells a missing value.
NULL_TOKEN = "null"
KEY_DIGEST = "keyhash"
VALUE_DIGEST = "nonkeyhash"


def joined_text(columns: Sequence[str | Column]) -> Column:
    """Values joined without separator, NULL written as ``null``; empty text adds nothing."""
    parts = [F.coalesce((col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN)) for c in columns]
    if not parts:
        return F.lit("")
    return F.concat(*parts)


def digest(columns: Sequence[str | Column]) -> Column:
    """Lower-case hexadecimal MD5 of :func:`joined_text` in UTF-8."""
    return F.md5(joined_text(columns))


def add_fingerprints(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Keep every column, ignored ones too, and append ``keyhash`` and ``nonkeyhash``."""
    clash = [c for c in df.columns if c.lower() in (KEY_DIGEST, VALUE_DIGEST)]
    if clash:
        raise ValueError(f"columns {clash} would be hidden by the digest columns")
    return df.withColumns(
        {KEY_DIGEST: digest(spec.key_columns), VALUE_DIGEST: digest(spec.compared_columns)}
    )


def strip_fingerprints(df: DataFrame) -> DataFrame:
    """Remove the digest columns before rows are handed to users."""
    return df.drop(KEY_DIGEST, VALUE_DIGEST)
