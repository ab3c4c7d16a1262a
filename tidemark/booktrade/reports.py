"""Reports over the chain of catalogue and stock capture runs.

All of them start from the run history (:func:`tidemark.operators.change_history`):
one shuffle by key gives every run's inserts, updates, deletes and unchanged
keys with the stored rows, so no report re-runs the chain or reads a stored
state.  Each report computes the catalogue history itself unless it is given
one (``history=``), for instance read back from a table written once.  Groupings by publisher or warehouse aggregate partially before their
shuffle, so a publisher holding a tenth of all rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.booktrade.tables import (
    CATALOG,
    EXTRACT,
    FIRST_EXTRACT,
    LAST_EXTRACT,
    NEW_EXTRACT,
    STOCK,
    catalog_history,
    catalog_lines,
    clean_isbn,
    roles,
    stock_history,
)
from tidemark.booktrade.chain_sql import CATALOG_EVENTS_SQL, STOCK_EVENTS_SQL
from tidemark.functions.columns import col
from tidemark.operators.align import DELETE, INSERT, UNCHANGED, UPDATE
from tidemark.operators.history import emitted_row, history_changes, run_order, run_table, state_after
from tidemark.operators.merge import apply_changes as merge_changes
from tidemark.operators.merge import replay_changes

CATALOG_COLUMNS = ["isbn_10", "title", "author", "publisher", "price", "qty_in_stock"]
CATALOG_VALUES = ["title", "author", "publisher", "price", "qty_in_stock"]
COMPARED = ["publisher", "price", "qty_in_stock"]
# Keys of each extract that estimates of change counts follow.
SAMPLED_KEYS = 1 << 22


def _history(spark: SparkSession, tables: str, history: DataFrame | None) -> DataFrame:
    return history if history is not None else catalog_history(spark, tables)


def _count(kind: str) -> Column:
    return F.count(F.when(F.col("change_type") == kind, F.lit(1)))


def _values(struct_col: str) -> Column:
    """The non-key catalogue values of a row struct, NULL when the row is absent."""
    s = F.col(struct_col)
    return F.when(s.isNotNull(), F.struct(*[s[c].alias(c) for c in CATALOG_VALUES]))


def change_counts(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Keys inserted, updated, deleted and unchanged per catalogue run, and keys stored after it."""
    h = _history(spark, tables, history)
    return h.groupBy(EXTRACT).agg(
        _count(INSERT).alias("inserted"),
        _count(UPDATE).alias("updated"),
        _count(DELETE).alias("deleted"),
        _count(UNCHANGED).alias("unchanged"),
        F.count(F.when(F.col("change_type") != DELETE, F.lit(1))).alias("state_rows"),
    )


def capture_all_changes(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Change rows of every catalogue run, computed from the history in one pass."""
    return history_changes(_history(spark, tables, history)).select(EXTRACT, "change_type", *CATALOG_COLUMNS)


def publisher_churn(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Inserted, updated and deleted books per publisher in every run after the first.

    Deletes count under the stored row's publisher, other changes under the new row's.
    """
    h = _history(spark, tables, history).where((F.col("run_seq") > 1) & (F.col("change_type") != UNCHANGED))
    return h.groupBy(EXTRACT, emitted_row()["publisher"].alias("publisher")).agg(
        _count(INSERT).alias("inserted"), _count(UPDATE).alias("updated"), _count(DELETE).alias("deleted")
    )


def top_churn_publishers(spark: SparkSession, tables: str, top: int = 10, history: DataFrame | None = None) -> DataFrame:
    """The publishers with the most changed books over all runs after the first.

    Ties go to the smaller publisher text in code-point order, NULL last.  The
    top rows are picked per partition and merged (no global sort).
    """
    h = _history(spark, tables, history).where((F.col("run_seq") > 1) & (F.col("change_type") != UNCHANGED))
    totals = h.groupBy(emitted_row()["publisher"].alias("publisher")).agg(F.count(F.lit(1)).alias("changes"))
    order = [F.col("changes").desc(), F.col("publisher").asc_nulls_last()]
    best = totals.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "publisher", "changes")


def changed_columns(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """For every update of every run, the compared columns whose values changed, in declared order."""
    h = _history(spark, tables, history).where(F.col("change_type") == UPDATE)
    spec = roles(spark, tables, CATALOG)
    names = F.array_compact(
        F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in spec.compared_columns])
    )
    return h.select(EXTRACT, "isbn_10", names.alias("changed_columns"))


def _normalised(name: str, value: Column) -> Column:
    """A compared value with formatting removed: outer white space, the text ``null``, currency notation."""
    text = F.regexp_replace(value, r"^\s+|\s+$", "")
    text = F.when(F.lower(text).isin("null", ""), F.lit(None)).otherwise(text)
    if name == "price":
        amount = F.regexp_replace(text, r"^(?:[A-Za-z]{3}\s*|[$£€]\s*)", "")
        return F.coalesce(amount.try_cast("decimal(18,2)").cast("string"), text)
    return text


def cosmetic_updates(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Updates whose changed compared values are all equal once formatting is removed.

    Outer white space, the text ``null`` against NULL, and currency notation of
    prices (``USD 16.19`` against ``$16.19``) are formatting; such updates are
    noise in the change feed rather than changes of the book.
    """
    spec = roles(spark, tables, CATALOG)
    h = _history(spark, tables, history).where(F.col("change_type") == UPDATE)
    old, new = F.col("old"), F.col("new")
    changed = [~old[c].eqNullSafe(new[c]) for c in spec.compared_columns]
    same = [_normalised(c, old[c]).eqNullSafe(_normalised(c, new[c])) for c in spec.compared_columns]
    cosmetic = F.lit(True)
    for c, s in zip(changed, same):
        cosmetic = cosmetic & (~c | s)
    names = F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in zip(changed, spec.compared_columns)]))
    return h.where(cosmetic).select(EXTRACT, "isbn_10", names.alias("changed_columns"))


def column_change_frequency(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Per run after the first and per compared column, how many updated keys changed it (zeros included)."""
    spec = roles(spark, tables, CATALOG)
    h = _history(spark, tables, history).where(F.col("run_seq") > 1)
    is_update = F.col("change_type") == UPDATE
    sums = h.groupBy(EXTRACT).agg(
        *[
            F.count(F.when(is_update & ~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(1))).alias(f"c{i}")
            for i, c in enumerate(spec.compared_columns)
        ]
    )
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(spec.compared_columns))
    return sums.selectExpr(EXTRACT, f"stack({len(spec.compared_columns)}, {pairs}) as (column_name, updates)")


def diff_snapshots(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Each extract against the previous extract: changed keys with the old and new rows."""
    h = _history(spark, tables, history).where((F.col("run_seq") > 1) & (F.col("change_type") != UNCHANGED))
    return h.select(EXTRACT, "change_type", "isbn_10", _values("prior").alias("old"), _values("new").alias("new"))


def next_state(spark: SparkSession, tables: str, extract_id: int = LAST_EXTRACT, history: DataFrame | None = None) -> DataFrame:
    """The stored state after the run on ``extract_id``."""
    return state_after(_history(spark, tables, history), extract_id).select(*CATALOG_COLUMNS)


def apply_changes(spark: SparkSession, tables: str, extract_id: int = NEW_EXTRACT) -> DataFrame:
    """Merge the change rows of the run on ``extract_id`` into the state the run before it left."""
    runs = [r for r in run_order(catalog_lines(spark, tables), EXTRACT) if r <= extract_id]
    h = catalog_history(spark, tables, runs=runs)
    earlier = [r for r in runs if r < extract_id]
    target = state_after(h, earlier[-1]).select(*CATALOG_COLUMNS) if earlier else None
    run_changes = history_changes(h.where(col(EXTRACT) == F.lit(extract_id))).select("change_type", *CATALOG_COLUMNS)
    if target is None:
        return run_changes.where(F.col("change_type") != DELETE).select(*CATALOG_COLUMNS)
    return merge_changes(target, run_changes, ["isbn_10"])


def rebuild_state_from_changes(spark: SparkSession, tables: str, extract_id: int = LAST_EXTRACT, history: DataFrame | None = None) -> DataFrame:
    """Replay every run's change rows up to ``extract_id`` from an empty table; no stored state is read."""
    changes = history_changes(_history(spark, tables, history)).where(col(EXTRACT) <= F.lit(extract_id))
    return replay_changes(changes.select(EXTRACT, "change_type", *CATALOG_COLUMNS), ["isbn_10"], EXTRACT).select(
        *CATALOG_COLUMNS
    )


def validity_history(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """One version per key and value span: the run that stored it and the run that ended it."""
    h = _history(spark, tables, history).where(F.col("change_type") != UNCHANGED)
    w = Window.partitionBy("isbn_10").orderBy(EXTRACT)
    ended = F.lead(EXTRACT).over(w)
    v = h.select("isbn_10", EXTRACT, "change_type", "new", ended.alias("valid_to"))
    return v.where(F.col("change_type") != DELETE).select(
        *[F.col("new")[c].alias(c) for c in CATALOG_COLUMNS],
        F.col(EXTRACT).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def net_changes(
    spark: SparkSession, tables: str, first: int = FIRST_EXTRACT, last: int = LAST_EXTRACT, history: DataFrame | None = None) -> DataFrame:
    """One net change per key between the states after runs ``first`` and ``last``.

    Both states come from one pass over the history and meet in an aggregation by key.
    """
    h = _history(spark, tables, history).where(F.col(EXTRACT).isin(first, last) & (F.col("change_type") != DELETE))
    old, new = (F.max(F.when(F.col(EXTRACT) == run, F.col("stored"))).alias(name) for run, name in ((first, "old"), (last, "new")))
    keys = h.groupBy("isbn_10").agg(old, new)
    same = F.lit(True)
    for c in roles(spark, tables, CATALOG).compared_columns:
        same = same & F.col("old")[c].eqNullSafe(F.col("new")[c])
    kind = F.when(F.col("old").isNull(), INSERT).when(F.col("new").isNull(), DELETE).when(~same, UPDATE)
    return keys.withColumn("change_type", kind).where(F.col("change_type").isNotNull()).select(
        "change_type", "isbn_10", _values("old").alias("old"), _values("new").alias("new")
    )


def key_lifecycle(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Per key: first and last extract holding it, in how many extracts, inserts and deletes."""
    h = _history(spark, tables, history)
    present = F.col("change_type") != DELETE
    return h.groupBy("isbn_10").agg(
        F.min(F.when(present, F.col(EXTRACT))).alias("first_seen"),
        F.max(F.when(present, F.col(EXTRACT))).alias("last_seen"),
        F.count(F.when(present, F.lit(1))).alias("extracts_present"),
        _count(INSERT).alias("inserts"),
        _count(DELETE).alias("deletes"),
    )


def reappearing_keys(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Deletes followed by a later insert of the same key, with both runs."""
    h = _history(spark, tables, history).where(F.col("change_type").isin(INSERT, DELETE))
    w = Window.partitionBy("isbn_10").orderBy(EXTRACT)
    d = h.select("isbn_10", EXTRACT, "change_type", F.lead(EXTRACT).over(w).alias("returned_in"))
    return d.where((F.col("change_type") == DELETE) & F.col("returned_in").isNotNull()).select(
        "isbn_10", F.col(EXTRACT).alias("deleted_in"), "returned_in"
    )


def _ignored_differ() -> Column:
    old, new = F.col("old"), F.col("new")
    return ~old["title"].eqNullSafe(new["title"]) | ~old["author"].eqNullSafe(new["author"])


def ignored_only_edits(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Unchanged keys whose extract title or author differ from the stored ones."""
    h = _history(spark, tables, history).where(
        (F.col("run_seq") > 1) & (F.col("change_type") == UNCHANGED) & _ignored_differ()
    )
    return h.select(
        EXTRACT,
        "isbn_10",
        F.col("old")["title"].alias("stored_title"),
        F.col("old")["author"].alias("stored_author"),
        F.col("new")["title"].alias("new_title"),
        F.col("new")["author"].alias("new_author"),
    )


def stale_ignored_values(spark: SparkSession, tables: str) -> DataFrame:
    """After the last run, stored rows whose title or author differ from the last extract's."""
    runs = run_order(catalog_lines(spark, tables), EXTRACT)
    h = catalog_history(spark, tables, runs=runs)
    last = runs[-1]
    s = h.where((col(EXTRACT) == F.lit(last)) & (F.col("change_type") != DELETE))
    s = s.where(
        ~F.col("stored")["title"].eqNullSafe(F.col("new")["title"])
        | ~F.col("stored")["author"].eqNullSafe(F.col("new")["author"])
    )
    return s.select(
        "isbn_10",
        F.col("stored")["title"].alias("state_title"),
        F.col("stored")["author"].alias("state_author"),
        F.col("new")["title"].alias("extract_title"),
        F.col("new")["author"].alias("extract_author"),
    )


def moved_key_candidates(spark: SparkSession, tables: str, history: DataFrame | None = None) -> DataFrame:
    """Deletes and inserts of one run whose keys match after trimming white space and upper-casing.

    An equi-join on (run, normalised key): only variants of one key pair up.
    """
    h = _history(spark, tables, history).where(F.col("change_type").isin(INSERT, DELETE))
    norm = clean_isbn(F.col("isbn_10"))
    rows = h.select(EXTRACT, "change_type", "isbn_10", norm.alias("norm"), emitted_row().alias("r"))
    gone = rows.where(F.col("change_type") == DELETE).select(
        F.col(EXTRACT).alias("d_run"), F.col("norm").alias("d_norm"), F.col("isbn_10").alias("deleted_key"), F.col("r").alias("d")
    )
    came = rows.where(F.col("change_type") == INSERT).select(
        F.col(EXTRACT).alias("i_run"), F.col("norm").alias("i_norm"), F.col("isbn_10").alias("inserted_key"), F.col("r").alias("i")
    )
    pairs = gone.join(came, (F.col("d_run") == F.col("i_run")) & (F.col("d_norm") == F.col("i_norm")))
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col("d")[c].eqNullSafe(F.col("i")[c])
    return pairs.select(F.col("d_run").alias(EXTRACT), "deleted_key", "inserted_key", same.alias("same_values"))


def warehouse_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Inserted, updated and deleted stock bins per warehouse in every stock run after the first."""
    h = stock_history(spark, tables).where((F.col("run_seq") > 1) & (F.col("change_type") != UNCHANGED))
    return h.groupBy(EXTRACT, "warehouse_code").agg(
        _count(INSERT).alias("inserted"), _count(UPDATE).alias("updated"), _count(DELETE).alias("deleted")
    )


def stock_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Change rows of every stock run from the history (no stored state)."""
    spec = roles(spark, tables, STOCK)
    return history_changes(stock_history(spark, tables)).select(EXTRACT, "change_type", *spec.columns)


def approx_qty_delta_quantiles(
    spark: SparkSession, tables: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of (new - stored) quantity over each stock run's updated bins.

    Only updates where both quantities are present and differ count.  The
    quantile sketch per run is small and merges across tasks; its rank error is
    at most 1/``accuracy`` of the run's delta count.
    """
    h = stock_history(spark, tables).where((F.col("run_seq") > 1) & (F.col("change_type") == UPDATE))
    delta = F.col("new")["qty_on_hand"].cast("bigint") - F.col("old")["qty_on_hand"].cast("bigint")
    d = h.select(EXTRACT, delta.alias("delta")).where(F.col("delta").isNotNull() & (F.col("delta") != 0))
    q = d.groupBy(EXTRACT).agg(F.percentile_approx("delta", list(quantiles), accuracy).alias("qs"))
    return q.select(
        EXTRACT,
        F.inline(F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("qs").alias("delta"))),
    ).select(EXTRACT, F.col("quantile").cast("double"), F.col("delta").cast("bigint"))


def approx_change_counts(spark: SparkSession, tables: str, sampled_keys: int = SAMPLED_KEYS) -> DataFrame:
    """Estimated inserted, updated and deleted keys per run, from a sample of the keys.

    A key is in the sample by its hash, so it is followed through all extracts:
    three quarters of the keys, or about ``sampled_keys`` per extract where that is less.  Only these are
    shuffled, reduced to 8 bytes for the key and 8 for its compared values.  With the default, an
    estimate is within 10 percent, or 100 keys, unless less than one key in 2,500 of a large extract changes that way.
    """
    spec = roles(spark, tables, CATALOG)
    lines = catalog_lines(spark, tables)
    runs = run_order(lines, EXTRACT)
    share = min(0.75, sampled_keys * max(len(runs), 1) / max(lines.count(), 1))
    fp_key = F.xxhash64(*[x for k in spec.key_columns for x in (col(k), col(k).isNull())])
    fp_val = F.xxhash64(F.lit(0), *[x for c in spec.compared_columns for x in (col(c), col(c).isNull())])
    sampled = F.pmod(fp_key, F.lit(1 << 30)) < int(share * (1 << 30))
    fp = lines.where(sampled).select(EXTRACT, fp_key.alias("k"), fp_val.alias("v")).distinct()
    d = fp.join(run_table(lines, EXTRACT, runs), EXTRACT)
    w = Window.partitionBy("k").orderBy(EXTRACT)
    seen_before, after = F.lag(EXTRACT).over(w), F.lead(EXTRACT).over(w)
    e = d.select(
        EXTRACT,
        "_tm_seq",
        "_tm_next",
        F.when(seen_before.isNull() | (seen_before != F.col("_tm_prev")), F.lit(INSERT))
        .when(F.lag("v").over(w) == F.col("v"), F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATE))
        .alias("kind"),
        (F.col("_tm_next").isNotNull() & (after.isNull() | (after != F.col("_tm_next")))).alias("vanishes"),
    )
    present = e.where(F.col("_tm_seq") > 1).groupBy(EXTRACT).agg(
        F.count(F.when(F.col("kind") == INSERT, 1)).alias("inserted"),
        F.count(F.when(F.col("kind") == UPDATE, 1)).alias("updated"),
    )
    gone = e.where(F.col("vanishes")).groupBy(F.col("_tm_next").alias(EXTRACT)).agg(F.count(F.lit(1)).alias("deleted"))
    later = run_table(lines, EXTRACT, runs).where(F.col("_tm_seq") > 1).select(EXTRACT)
    out = later.join(present, EXTRACT, "left").join(gone, EXTRACT, "left")
    return out.select(
        EXTRACT,
        *[(F.coalesce(F.col(c), F.lit(0)) / share).alias(c) for c in ("inserted", "updated", "deleted")],
    )


def approx_distinct_keys(spark: SparkSession, tables: str, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct keys of each catalogue extract."""
    lines = catalog_lines(spark, tables)
    return lines.groupBy(EXTRACT).agg(F.approx_count_distinct("isbn_10", relative_error).cast("double").alias("approx_keys"))


__all__ = [
    "apply_changes",
    "approx_change_counts",
    "approx_distinct_keys",
    "approx_qty_delta_quantiles",
    "capture_all_changes",
    "change_counts",
    "changed_columns",
    "column_change_frequency",
    "cosmetic_updates",
    "diff_snapshots",
    "ignored_only_edits",
    "key_lifecycle",
    "moved_key_candidates",
    "net_changes",
    "next_state",
    "publisher_churn",
    "reappearing_keys",
    "rebuild_state_from_changes",
    "stale_ignored_values",
    "stock_changes",
    "top_churn_publishers",
    "validity_history",
    "warehouse_churn",
]


# DuckDB statements of what the reports return, over the tables as views of their names.
_ROW = ["isbn_10", "title", "author", "publisher", "price", "qty_in_stock"]
_VALUES = ["title", "author", "publisher", "price", "qty_in_stock"]

CHANGE_COUNTS_SQL = CATALOG_EVENTS_SQL + """
SELECT extract_id,
       count(*) FILTER (WHERE change_type = 'insert') AS inserted,
       count(*) FILTER (WHERE change_type = 'update') AS updated,
       count(*) FILTER (WHERE change_type = 'delete') AS deleted,
       count(*) FILTER (WHERE change_type = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE change_type <> 'delete') AS state_rows
FROM events GROUP BY extract_id
"""

PUBLISHER_CHURN_SQL = CATALOG_EVENTS_SQL + """
SELECT extract_id, CASE WHEN change_type = 'delete' THEN o_publisher ELSE n_publisher END AS publisher,
       count(*) FILTER (WHERE change_type = 'insert') AS inserted,
       count(*) FILTER (WHERE change_type = 'update') AS updated,
       count(*) FILTER (WHERE change_type = 'delete') AS deleted
FROM events WHERE seq > 1 AND change_type <> 'unchanged' GROUP BY 1, 2
"""

TOP_CHURN_PUBLISHERS_SQL = CATALOG_EVENTS_SQL + """
, totals AS (
  SELECT CASE WHEN change_type = 'delete' THEN o_publisher ELSE n_publisher END AS publisher, count(*) AS changes
  FROM events WHERE seq > 1 AND change_type <> 'unchanged' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, publisher ASC NULLS LAST) AS INTEGER) AS rank, publisher, changes
FROM totals ORDER BY changes DESC, publisher ASC NULLS LAST LIMIT 10
"""

CHANGED_COLUMNS_SQL = CATALOG_EVENTS_SQL + """
SELECT extract_id, isbn_10,
       list_filter([CASE WHEN o_publisher IS DISTINCT FROM n_publisher THEN 'publisher' END,
                    CASE WHEN o_price IS DISTINCT FROM n_price THEN 'price' END,
                    CASE WHEN o_qty_in_stock IS DISTINCT FROM n_qty_in_stock THEN 'qty_in_stock' END],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM events WHERE change_type = 'update'
"""

COLUMN_CHANGE_FREQUENCY_SQL = CATALOG_EVENTS_SQL + """
, per_run AS (
  SELECT extract_id,
         count(*) FILTER (WHERE change_type = 'update' AND o_publisher IS DISTINCT FROM n_publisher) AS publisher,
         count(*) FILTER (WHERE change_type = 'update' AND o_price IS DISTINCT FROM n_price) AS price,
         count(*) FILTER (WHERE change_type = 'update' AND o_qty_in_stock IS DISTINCT FROM n_qty_in_stock) AS qty_in_stock
  FROM events WHERE seq > 1 GROUP BY extract_id
)
SELECT extract_id, 'publisher' AS column_name, publisher AS updates FROM per_run
UNION ALL SELECT extract_id, 'price', price FROM per_run
UNION ALL SELECT extract_id, 'qty_in_stock', qty_in_stock FROM per_run
"""

DIFF_SNAPSHOTS_SQL = CATALOG_EVENTS_SQL + f"""
SELECT extract_id, change_type, isbn_10,
       CASE WHEN p_isbn_10 IS NULL THEN NULL ELSE {{{", ".join(f"'{c}': p_{c}" for c in _VALUES)}}} END AS old,
       CASE WHEN n_isbn_10 IS NULL THEN NULL ELSE {{{", ".join(f"'{c}': n_{c}" for c in _VALUES)}}} END AS new
FROM events WHERE seq > 1 AND change_type <> 'unchanged'
"""


def _state_after_sql(extract_id: int) -> str:
    cols = ", ".join(f"s_{c} AS {c}" for c in _ROW)
    return CATALOG_EVENTS_SQL + f"""
SELECT {cols} FROM events WHERE extract_id = {extract_id} AND change_type <> 'delete'
"""


NEXT_STATE_SQL = _state_after_sql(LAST_EXTRACT)
APPLY_CHANGES_SQL = _state_after_sql(NEW_EXTRACT)
REBUILD_STATE_FROM_CHANGES_SQL = _state_after_sql(LAST_EXTRACT)

VALIDITY_HISTORY_SQL = CATALOG_EVENTS_SQL + f"""
, v AS (
  SELECT *, lead(extract_id) OVER (PARTITION BY isbn_10 ORDER BY seq) AS valid_to
  FROM events WHERE change_type <> 'unchanged'
)
SELECT {", ".join(f"n_{c} AS {c}" for c in _ROW)}, extract_id AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM v WHERE change_type IN ('insert', 'update')
"""

NET_CHANGES_SQL = CATALOG_EVENTS_SQL + f"""
, a AS (SELECT * FROM events WHERE extract_id = {FIRST_EXTRACT} AND change_type <> 'delete'),
  b AS (SELECT * FROM events WHERE extract_id = {LAST_EXTRACT} AND change_type <> 'delete')
SELECT CASE WHEN a.isbn_10 IS NULL THEN 'insert' WHEN b.isbn_10 IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       coalesce(b.isbn_10, a.isbn_10) AS isbn_10,
       CASE WHEN a.isbn_10 IS NULL THEN NULL ELSE {{{", ".join(f"'{c}': a.s_{c}" for c in _VALUES)}}} END AS old,
       CASE WHEN b.isbn_10 IS NULL THEN NULL ELSE {{{", ".join(f"'{c}': b.s_{c}" for c in _VALUES)}}} END AS new
FROM a FULL OUTER JOIN b ON a.isbn_10 = b.isbn_10
WHERE a.isbn_10 IS NULL OR b.isbn_10 IS NULL
   OR a.s_publisher IS DISTINCT FROM b.s_publisher OR a.s_price IS DISTINCT FROM b.s_price
   OR a.s_qty_in_stock IS DISTINCT FROM b.s_qty_in_stock
"""

KEY_LIFECYCLE_SQL = CATALOG_EVENTS_SQL + """
SELECT isbn_10,
       min(extract_id) FILTER (WHERE change_type <> 'delete') AS first_seen,
       max(extract_id) FILTER (WHERE change_type <> 'delete') AS last_seen,
       count(*) FILTER (WHERE change_type <> 'delete') AS extracts_present,
       count(*) FILTER (WHERE change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE change_type = 'delete') AS deletes
FROM events GROUP BY isbn_10
"""

REAPPEARING_KEYS_SQL = CATALOG_EVENTS_SQL + """
, d AS (
  SELECT isbn_10, extract_id, change_type,
         min(extract_id) FILTER (WHERE change_type = 'insert')
           OVER (PARTITION BY isbn_10 ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS returned_in
  FROM events
)
SELECT isbn_10, extract_id AS deleted_in, returned_in FROM d WHERE change_type = 'delete' AND returned_in IS NOT NULL
"""

IGNORED_ONLY_EDITS_SQL = CATALOG_EVENTS_SQL + """
SELECT extract_id, isbn_10, o_title AS stored_title, o_author AS stored_author, n_title AS new_title, n_author AS new_author
FROM events
WHERE seq > 1 AND change_type = 'unchanged' AND (o_title IS DISTINCT FROM n_title OR o_author IS DISTINCT FROM n_author)
"""

STALE_IGNORED_VALUES_SQL = CATALOG_EVENTS_SQL + """
SELECT isbn_10, s_title AS state_title, s_author AS state_author, n_title AS extract_title, n_author AS extract_author
FROM events
WHERE seq = (SELECT max(seq) FROM runs) AND change_type <> 'delete'
  AND (s_title IS DISTINCT FROM n_title OR s_author IS DISTINCT FROM n_author)
"""

MOVED_KEY_CANDIDATES_SQL = CATALOG_EVENTS_SQL + r"""
, d AS (SELECT extract_id, isbn_10, o_publisher AS pu, o_price AS pr, o_qty_in_stock AS q,
               upper(regexp_replace(isbn_10, '^\s+|\s+$', '', 'g')) AS norm FROM events WHERE change_type = 'delete'),
  i AS (SELECT extract_id, isbn_10, n_publisher AS pu, n_price AS pr, n_qty_in_stock AS q,
               upper(regexp_replace(isbn_10, '^\s+|\s+$', '', 'g')) AS norm FROM events WHERE change_type = 'insert')
SELECT d.extract_id, d.isbn_10 AS deleted_key, i.isbn_10 AS inserted_key,
       d.pu IS NOT DISTINCT FROM i.pu AND d.pr IS NOT DISTINCT FROM i.pr AND d.q IS NOT DISTINCT FROM i.q AS same_values
FROM d JOIN i ON d.extract_id = i.extract_id AND d.norm = i.norm
"""

WAREHOUSE_CHURN_SQL = STOCK_EVENTS_SQL + """
SELECT extract_id, CASE WHEN change_type = 'delete' THEN o_warehouse_code ELSE n_warehouse_code END AS warehouse_code,
       count(*) FILTER (WHERE change_type = 'insert') AS inserted,
       count(*) FILTER (WHERE change_type = 'update') AS updated,
       count(*) FILTER (WHERE change_type = 'delete') AS deleted
FROM events WHERE seq > 1 AND change_type <> 'unchanged' GROUP BY 1, 2
"""
