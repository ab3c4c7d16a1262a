"""Checks that run before or beside change capture: profiles, role faults, digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.booktrade.tables import CATALOG, EXTRACT, LAST_EXTRACT, STOCK, catalog_lines, extract, roles, stock_rows, table
from tidemark.functions.columns import col
from tidemark.functions.digest import add_fingerprints as fingerprint
from tidemark.functions.digest import digest, joined_text
from tidemark.functions.digest import strip_fingerprints as strip
from tidemark.functions.naming import from_state_layout as from_layout
from tidemark.functions.naming import state_name_column, to_state_layout
from tidemark.spec import RESERVED_NAMES

NULL_TEXT = "null"


def extract_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per catalogue extract: lines, distinct rows, distinct keys, NULL or empty prices, NULL quantities.

    Three aggregation levels (row, key, extract), each combining before its
    shuffle, so repeated lines and hot keys shrink early.
    """
    lines = catalog_lines(spark, tables)
    rows = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))

    def lines_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    keys = rows.groupBy(EXTRACT, "isbn_10").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("rows"),
        lines_where(F.col("price").isNull()).alias("null_price"),
        lines_where(F.col("price") == "").alias("empty_price"),
        lines_where(F.col("qty_in_stock").isNull()).alias("null_qty"),
    )
    return keys.groupBy(EXTRACT).agg(
        F.sum("lines").alias("lines"),
        F.sum("rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum("null_price").alias("null_price"),
        F.sum("empty_price").alias("empty_price"),
        F.sum("null_qty").alias("null_qty"),
    )


def dedupe_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Lines repeated verbatim within an extract collapsed to one."""
    return catalog_lines(spark, tables).distinct()


def key_copies(rows: DataFrame, group: list[str], key: str, compared: list[str]) -> DataFrame:
    """Keys occurring on two or more lines: ``lines`` and ``distinct_rows`` among them."""
    columns = list(dict.fromkeys([*group, key, *compared]))
    per_row = rows.groupBy(*[col(c) for c in columns]).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(*[col(c) for c in group], col(key).alias("key_text"))
        .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("lines") >= 2)
    )


def duplicate_key_report(spark: SparkSession, tables: str) -> DataFrame:
    """Keys on more than one line of an extract, catalogue and partner files, and whether the copies agree."""
    from tidemark.booktrade.partner import conform_schema

    cat_spec = roles(spark, tables, CATALOG)
    cat = key_copies(catalog_lines(spark, tables), [EXTRACT], cat_spec.key_columns[0], [c for c in cat_spec.columns])
    p_spec = roles(spark, tables, "partner")
    records = conform_schema(spark, tables)
    part = key_copies(records, [EXTRACT], p_spec.key_columns[0], list(p_spec.columns))
    return cat.select(F.lit(CATALOG).alias("source"), "*").unionByName(
        part.select(F.lit("partner").alias("source"), "*")
    ).select("source", EXTRACT, "key_text", "lines", "distinct_rows")


def null_text_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Compared values spelled exactly as the text ``null``, which the legacy digest confuses with NULL."""
    spec = roles(spark, tables, CATALOG)
    lines = catalog_lines(spark, tables)
    found = [
        lines.where(col(c) == F.lit(NULL_TEXT)).select(EXTRACT, "isbn_10", F.lit(c).alias("column_name"))
        for c in spec.compared_columns
    ]
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.distinct()


def digest_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct stock keys whose joined key text (the legacy digest input) coincides."""
    spec = roles(spark, tables, STOCK)
    keys = list(spec.key_columns)
    rows = stock_rows(spark, tables).select(EXTRACT, *[col(k) for k in keys]).distinct()
    return (
        rows.groupBy(EXTRACT, joined_text(keys).alias("key_text"))
        .agg(F.count(F.lit(1)).alias("keys"))
        .where(F.col("keys") >= 2)
    )


def distinct_key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys (NULL parts equal) per extract."""
    return rows.select(EXTRACT, *[col(k) for k in keys]).distinct().groupBy(EXTRACT).agg(F.count(F.lit(1)).alias("keys"))


def truncated_extract_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Extracts holding fewer than half the previous extract's keys, per source."""
    cat = distinct_key_counts(catalog_lines(spark, tables), list(roles(spark, tables, CATALOG).key_columns))
    stock = distinct_key_counts(stock_rows(spark, tables), list(roles(spark, tables, STOCK).key_columns))
    both = cat.select(F.lit(CATALOG).alias("source"), "*").unionByName(stock.select(F.lit(STOCK).alias("source"), "*"))
    previous = F.lag("keys").over(Window.partitionBy("source").orderBy(EXTRACT))
    d = both.select("source", EXTRACT, "keys", previous.alias("previous_keys"))
    return d.where(F.col("previous_keys").isNotNull()).withColumn(
        "flagged", F.col("keys") * 2 < F.col("previous_keys")
    )


def _effective_key():
    return F.col("is_key") & ~F.col("is_ignored")


def role_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Faults of each source's declared roles: no_key, key_and_ignored, reserved_name, name_collision."""
    r = table(spark, tables, "role_specs")
    no_key = (
        r.groupBy("source")
        .agg(F.max(_effective_key()).alias("has_key"))
        .where(~F.col("has_key"))
        .select("source", F.lit("no_key").alias("problem"), F.lit(None).cast("string").alias("column_name"))
    )
    both = r.where(F.col("is_key") & F.col("is_ignored")).select(
        "source", F.lit("key_and_ignored").alias("problem"), "column_name"
    )
    reserved = r.where(F.lower("column_name").isin(*RESERVED_NAMES)).select(
        "source", F.lit("reserved_name").alias("problem"), "column_name"
    )
    folded = F.lower(state_name_column(F.col("column_name")))
    clash = (
        r.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("source", folded)))
        .where(F.col("_n") > 1)
        .select("source", F.lit("name_collision").alias("problem"), "column_name")
    )
    return no_key.unionByName(both).unionByName(reserved).unionByName(clash)


def column_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Each source's key, compared and ignored columns in declared order."""
    r = table(spark, tables, "role_specs")

    def names(cond):
        ordered = F.array_sort(F.collect_list(F.when(cond, F.struct("position", "column_name"))))
        return F.transform(ordered, lambda x: x["column_name"])

    return r.groupBy("source").agg(
        names(_effective_key()).alias("key_columns"),
        names(~F.col("is_key") & ~F.col("is_ignored")).alias("compared_columns"),
        names(F.col("is_ignored")).alias("ignored_columns"),
    )


def state_layout_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each declared column's name in the legacy state layout."""
    r = table(spark, tables, "role_specs")
    return r.select("source", "position", "column_name", state_name_column(F.col("column_name")).alias("state_name"))


def null_token_concat(spark: SparkSession, tables: str) -> DataFrame:
    """The texts the legacy digests are taken of, per distinct catalogue row."""
    spec = roles(spark, tables, CATALOG)
    lines = catalog_lines(spark, tables)
    return lines.select(
        EXTRACT,
        "isbn_10",
        joined_text(spec.key_columns).alias("key_text"),
        joined_text(spec.compared_columns).alias("value_text"),
    ).distinct()


def key_digest(spark: SparkSession, tables: str) -> DataFrame:
    """The legacy key digest of every stock row (composite key)."""
    spec = roles(spark, tables, STOCK)
    keys = list(spec.key_columns)
    return stock_rows(spark, tables).select(EXTRACT, *[col(k) for k in keys], digest(keys).alias("keyhash"))


def value_digest(spark: SparkSession, tables: str) -> DataFrame:
    """The legacy value digest of every distinct catalogue row."""
    spec = roles(spark, tables, CATALOG)
    lines = catalog_lines(spark, tables)
    return lines.select(EXTRACT, "isbn_10", digest(spec.compared_columns).alias("nonkeyhash")).distinct()


def add_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Every catalogue line with its key and value digests appended."""
    return fingerprint(catalog_lines(spark, tables), roles(spark, tables, CATALOG))


def strip_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprinted lines with the digests removed again."""
    return strip(add_fingerprints(spark, tables))


def from_state_layout(spark: SparkSession, tables: str, extract_id: int = LAST_EXTRACT) -> DataFrame:
    """An extract's distinct rows put in the legacy layout and restored to the declared names."""
    spec = roles(spark, tables, CATALOG)
    stored = to_state_layout(fingerprint(extract(catalog_lines(spark, tables), extract_id), spec), spec)
    return from_layout(stored, spec)


# DuckDB statements of what the checks return, over the tables as views of their names.
EXTRACT_PROFILE_SQL = """
SELECT extract_id,
       count(*) AS lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_extracts d WHERE d.extract_id = c.extract_id)) AS distinct_rows,
       count(DISTINCT isbn_10) AS distinct_keys,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE price = '') AS empty_price,
       count(*) FILTER (WHERE qty_in_stock IS NULL) AS null_qty
FROM catalog_extracts c GROUP BY extract_id
"""

DEDUPE_EXTRACT_SQL = "SELECT DISTINCT * FROM catalog_extracts"

NULL_TEXT_CONFLICTS_SQL = """
SELECT DISTINCT extract_id, isbn_10, column_name FROM (
  SELECT extract_id, isbn_10, 'publisher' AS column_name FROM catalog_extracts WHERE publisher = 'null'
  UNION ALL SELECT extract_id, isbn_10, 'price' FROM catalog_extracts WHERE price = 'null'
  UNION ALL SELECT extract_id, isbn_10, 'qty_in_stock' FROM catalog_extracts WHERE qty_in_stock = 'null'
)
"""

DIGEST_COLLISIONS_SQL = """
SELECT extract_id, key_text, count(*) AS keys FROM (
  SELECT DISTINCT extract_id, warehouse_code, bin_code, isbn_10,
         coalesce(warehouse_code, 'null') || coalesce(bin_code, 'null') || coalesce(isbn_10, 'null') AS key_text
  FROM stock_extracts
) GROUP BY extract_id, key_text HAVING count(*) >= 2
"""

TRUNCATED_EXTRACT_GUARD_SQL = """
WITH k AS (
  SELECT 'catalog' AS source, extract_id, count(*) AS keys
  FROM (SELECT DISTINCT extract_id, isbn_10 FROM catalog_extracts) GROUP BY extract_id
  UNION ALL
  SELECT 'stock', extract_id, count(*)
  FROM (SELECT DISTINCT extract_id, warehouse_code, bin_code, isbn_10 FROM stock_extracts) GROUP BY extract_id
), p AS (
  SELECT *, lag(keys) OVER (PARTITION BY source ORDER BY extract_id) AS previous_keys FROM k
)
SELECT source, extract_id, keys, previous_keys, keys * 2 < previous_keys AS flagged FROM p WHERE previous_keys IS NOT NULL
"""

ROLE_VALIDATION_SQL = r"""
WITH n AS (
  SELECT *, lower('PCP' || regexp_replace(column_name, '[\s,;{}()]+', '_', 'g')) AS folded FROM role_specs
)
SELECT source, 'no_key' AS problem, CAST(NULL AS VARCHAR) AS column_name
FROM role_specs GROUP BY source HAVING NOT bool_or(is_key AND NOT is_ignored)
UNION ALL SELECT source, 'key_and_ignored', column_name FROM role_specs WHERE is_key AND is_ignored
UNION ALL SELECT source, 'reserved_name', column_name FROM role_specs
  WHERE lower(column_name) IN ('keyhash', 'nonkeyhash', 'currentkeyhash', 'currentnonkeyhash')
UNION ALL SELECT a.source, 'name_collision', a.column_name FROM n a
  WHERE (SELECT count(*) FROM n b WHERE b.source = a.source AND b.folded = a.folded) > 1
"""

COLUMN_ROLES_SQL = """
SELECT source,
       coalesce(list(column_name ORDER BY position) FILTER (WHERE is_key AND NOT is_ignored), []) AS key_columns,
       coalesce(list(column_name ORDER BY position) FILTER (WHERE NOT is_key AND NOT is_ignored), []) AS compared_columns,
       coalesce(list(column_name ORDER BY position) FILTER (WHERE is_ignored), []) AS ignored_columns
FROM role_specs GROUP BY source
"""

TO_STATE_LAYOUT_SQL = r"""
SELECT source, position, column_name, 'PCP' || regexp_replace(column_name, '[\s,;{}()]+', '_', 'g') AS state_name
FROM role_specs
"""

NULL_TOKEN_CONCAT_SQL = """
SELECT DISTINCT extract_id, isbn_10, coalesce(isbn_10, 'null') AS key_text,
       coalesce(publisher, 'null') || coalesce(price, 'null') || coalesce(qty_in_stock, 'null') AS value_text
FROM catalog_extracts
"""

KEY_DIGEST_SQL = """
SELECT extract_id, warehouse_code, bin_code, isbn_10,
       md5(coalesce(warehouse_code, 'null') || coalesce(bin_code, 'null') || coalesce(isbn_10, 'null')) AS keyhash
FROM stock_extracts
"""

VALUE_DIGEST_SQL = """
SELECT DISTINCT extract_id, isbn_10,
       md5(coalesce(publisher, 'null') || coalesce(price, 'null') || coalesce(qty_in_stock, 'null')) AS nonkeyhash
FROM catalog_extracts
"""

ADD_FINGERPRINTS_SQL = """
SELECT *, md5(coalesce(isbn_10, 'null')) AS keyhash,
       md5(coalesce(publisher, 'null') || coalesce(price, 'null') || coalesce(qty_in_stock, 'null')) AS nonkeyhash
FROM catalog_extracts
"""

STRIP_FINGERPRINTS_SQL = "SELECT * FROM catalog_extracts"

FROM_STATE_LAYOUT_SQL = f"""
SELECT isbn_10, title, author, publisher, price, qty_in_stock, md5(coalesce(isbn_10, 'null')) AS keyhash,
       md5(coalesce(publisher, 'null') || coalesce(price, 'null') || coalesce(qty_in_stock, 'null')) AS nonkeyhash
FROM (SELECT DISTINCT isbn_10, title, author, publisher, price, qty_in_stock
      FROM catalog_extracts WHERE extract_id = {LAST_EXTRACT})
"""
