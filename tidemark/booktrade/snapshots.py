"""Two catalogue extracts side by side: alignment, images and the change classes.

The old side is extract ``old_extract`` and the new side ``new_extract``;
lines equal in all columns count once.  The per-class jobs use the cheapest
join that answers them (anti joins read only the other side's keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.booktrade.tables import CATALOG, NEW_EXTRACT, OLD_EXTRACT, catalog_lines, extract, roles
from tidemark.operators import align as pairs_of
from tidemark.operators.align import (
    deleted_rows as deleted,
    inserted_rows as inserted,
    new_image as new_side,
    nonempty_classes as classes,
    old_image as old_side,
    unchanged_rows as unchanged,
    updated_rows as updated,
)

VALUES = ["title", "author", "publisher", "price", "qty_in_stock"]


def _sides(spark: SparkSession, tables: str, old_extract: int, new_extract: int, dedupe_old=True, dedupe_new=True):
    """The two extracts; a side read only for its keys (by an anti join) keeps its repeated lines."""
    lines = catalog_lines(spark, tables)

    def side(extract_id, dedupe):
        return extract(lines, extract_id) if dedupe else lines.where(F.col("extract_id") == extract_id).drop("extract_id")

    return side(old_extract, dedupe_old), side(new_extract, dedupe_new), roles(spark, tables, CATALOG)


def _pairs(spark, tables, old_extract, new_extract) -> DataFrame:
    old, new, spec = _sides(spark, tables, old_extract, new_extract)
    return pairs_of(old, new, spec)


def _values(name: str):
    s = F.col(name)
    return F.when(s.isNotNull(), F.struct(*[s[c].alias(c) for c in VALUES])).alias(name)


def align_snapshots(
    spark: SparkSession, tables: str, old_extract: int = OLD_EXTRACT, new_extract: int = NEW_EXTRACT
) -> DataFrame:
    """One row per key of either extract with the old and new values (NULL where absent)."""
    return _pairs(spark, tables, old_extract, new_extract).select("isbn_10", _values("old"), _values("new"))


def new_image(spark: SparkSession, tables: str, old_extract: int = OLD_EXTRACT, new_extract: int = NEW_EXTRACT) -> DataFrame:
    """The new side of the aligned pairs: the new extract's distinct rows."""
    return new_side(_pairs(spark, tables, old_extract, new_extract))


def old_image(spark: SparkSession, tables: str, old_extract: int = OLD_EXTRACT, new_extract: int = NEW_EXTRACT) -> DataFrame:
    """The old side of the aligned pairs: the old extract's distinct rows."""
    return old_side(_pairs(spark, tables, old_extract, new_extract))


def inserted_rows(spark: SparkSession, tables: str, old_extract: int = OLD_EXTRACT, new_extract: int = NEW_EXTRACT) -> DataFrame:
    """New rows whose key the old extract lacks."""
    return inserted(*_sides(spark, tables, old_extract, new_extract, dedupe_old=False))


def updated_rows(spark: SparkSession, tables: str, old_extract: int = OLD_EXTRACT, new_extract: int = NEW_EXTRACT) -> DataFrame:
    """New rows whose key exists in the old extract with a different compared value."""
    return updated(*_sides(spark, tables, old_extract, new_extract))


def deleted_rows(spark: SparkSession, tables: str, old_extract: int = OLD_EXTRACT, new_extract: int = NEW_EXTRACT) -> DataFrame:
    """Old rows whose key is missing from the new extract, with the old values."""
    return deleted(*_sides(spark, tables, old_extract, new_extract, dedupe_new=False))


def unchanged_rows(spark: SparkSession, tables: str, old_extract: int = OLD_EXTRACT, new_extract: int = NEW_EXTRACT) -> DataFrame:
    """Old rows whose key and compared values are unchanged, with the old values."""
    return unchanged(*_sides(spark, tables, old_extract, new_extract))


def nonempty_classes(spark: SparkSession, tables: str, old_extract: int = OLD_EXTRACT, new_extract: int = NEW_EXTRACT) -> DataFrame:
    """Whether each of the four change classes has any key."""
    return classes(_pairs(spark, tables, old_extract, new_extract))


# DuckDB statements of what the jobs return, over the tables as views of their names.
_SIDES_SQL = f"""
WITH a AS (SELECT DISTINCT isbn_10, title, author, publisher, price, qty_in_stock
           FROM catalog_extracts WHERE extract_id = {OLD_EXTRACT}),
     b AS (SELECT DISTINCT isbn_10, title, author, publisher, price, qty_in_stock
           FROM catalog_extracts WHERE extract_id = {NEW_EXTRACT}),
     pairs AS (
  SELECT coalesce(b.isbn_10, a.isbn_10) AS isbn_10,
         a.isbn_10 AS a_key, a.title AS a_title, a.author AS a_author, a.publisher AS a_publisher,
         a.price AS a_price, a.qty_in_stock AS a_qty_in_stock,
         b.isbn_10 AS b_key, b.title AS b_title, b.author AS b_author, b.publisher AS b_publisher,
         b.price AS b_price, b.qty_in_stock AS b_qty_in_stock,
         a.publisher IS NOT DISTINCT FROM b.publisher AND a.price IS NOT DISTINCT FROM b.price
           AND a.qty_in_stock IS NOT DISTINCT FROM b.qty_in_stock AS same
  FROM a FULL OUTER JOIN b ON a.isbn_10 IS NOT DISTINCT FROM b.isbn_10
)
"""

ALIGN_SNAPSHOTS_SQL = _SIDES_SQL + """
SELECT isbn_10,
       CASE WHEN a_key IS NULL THEN NULL ELSE {'title': a_title, 'author': a_author, 'publisher': a_publisher,
            'price': a_price, 'qty_in_stock': a_qty_in_stock} END AS old,
       CASE WHEN b_key IS NULL THEN NULL ELSE {'title': b_title, 'author': b_author, 'publisher': b_publisher,
            'price': b_price, 'qty_in_stock': b_qty_in_stock} END AS new
FROM pairs
"""

NEW_IMAGE_SQL = _SIDES_SQL + "SELECT * FROM b"
OLD_IMAGE_SQL = _SIDES_SQL + "SELECT * FROM a"

INSERTED_ROWS_SQL = _SIDES_SQL + """
SELECT b_key AS isbn_10, b_title AS title, b_author AS author, b_publisher AS publisher, b_price AS price,
       b_qty_in_stock AS qty_in_stock FROM pairs WHERE a_key IS NULL
"""

DELETED_ROWS_SQL = _SIDES_SQL + """
SELECT a_key AS isbn_10, a_title AS title, a_author AS author, a_publisher AS publisher, a_price AS price,
       a_qty_in_stock AS qty_in_stock FROM pairs WHERE b_key IS NULL
"""

UPDATED_ROWS_SQL = _SIDES_SQL + """
SELECT b_key AS isbn_10, b_title AS title, b_author AS author, b_publisher AS publisher, b_price AS price,
       b_qty_in_stock AS qty_in_stock FROM pairs WHERE a_key IS NOT NULL AND b_key IS NOT NULL AND NOT same
"""

UNCHANGED_ROWS_SQL = _SIDES_SQL + """
SELECT a_key AS isbn_10, a_title AS title, a_author AS author, a_publisher AS publisher, a_price AS price,
       a_qty_in_stock AS qty_in_stock FROM pairs WHERE a_key IS NOT NULL AND b_key IS NOT NULL AND same
"""

NONEMPTY_CLASSES_SQL = _SIDES_SQL + """
SELECT 'insert' AS change_type, coalesce(bool_or(a_key IS NULL), false) AS has_rows FROM pairs
UNION ALL SELECT 'update', coalesce(bool_or(a_key IS NOT NULL AND b_key IS NOT NULL AND NOT same), false) FROM pairs
UNION ALL SELECT 'delete', coalesce(bool_or(b_key IS NULL), false) FROM pairs
UNION ALL SELECT 'unchanged', coalesce(bool_or(a_key IS NOT NULL AND b_key IS NOT NULL AND same), false) FROM pairs
"""
