"""DuckDB statement of the catalogue and stock capture chains, for checking the jobs.

The chain is stated in its closed form: a key is stored after run n exactly
when extract n holds it; its compared values are extract n's; its ignored
values come from the run that last inserted or updated it.  The statement
defines ``events`` with one row per run and key:

``extract_id, seq, change_type, <keys>``, then ``n_<col>`` (the extract's row,
NULL for deletes), ``s_<col>`` (stored after the run, NULL for deletes) and
``o_<col>`` (stored before the run, NULL for inserts) for every other column,
and ``p_<col>`` (the key's row in the previous extract, NULL when absent).
"""

from __future__ import annotations


def chain_events_sql(table: str, keys: list[str], values: list[str], compared: list[str], match: str = "exact") -> str:
    """``WITH ...`` clauses ending in ``events``; ``match`` is ``exact`` or ``digest``."""
    allc = keys + values
    cols = ", ".join(allc)
    if match == "digest":
        keyhash = "md5(" + " || ".join(f"coalesce(CAST({k} AS VARCHAR), 'null')" for k in keys) + ")"
        valhash = "md5(" + (" || ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in compared) or "''") + ")"
        ident = f"{keyhash} AS mk, {valhash} AS mv"
        part, same_key, same_val = "mk", "b.mk = s.mk", "prev_mv IS NOT DISTINCT FROM mv"
    else:
        ident = f"{{{', '.join(repr(k) + ': ' + k for k in keys)}}} AS mk, " + (
            f"{{{', '.join(repr(c) + ': ' + c for c in compared)}}} AS mv" if compared else "0 AS mv"
        )
        part, same_key, same_val = "mk", "b.mk = s.mk", "prev_mv IS NOT DISTINCT FROM mv"
    n_cols = ", ".join(f"s.{c} AS n_{c}" for c in allc)
    s_cols = ", ".join(f"b.{c} AS s_{c}" for c in allc)
    o_cols = ", ".join(f"CASE WHEN kind <> 'insert' THEN lag(s_{c}) OVER w END AS o_{c}" for c in allc)
    p_cols = ", ".join(f"CASE WHEN prev_seq = seq - 1 THEN lag(n_{c}) OVER w END AS p_{c}" for c in allc)
    del_keys = ", ".join(f"p.n_{k} AS {k}" for k in keys)
    del_n = ", ".join(f"NULL AS n_{c}" for c in allc)
    del_s = ", ".join(f"NULL AS s_{c}" for c in allc)
    del_o = ", ".join(f"p.s_{c} AS o_{c}" for c in allc)
    del_p = ", ".join(f"p.n_{c} AS p_{c}" for c in allc)
    pres_keys = ", ".join(f"n_{k} AS {k}" for k in keys)
    n_list = ", ".join(f"n_{c}" for c in allc)
    s_list = ", ".join(f"s_{c}" for c in allc)
    o_list = ", ".join(f"o_{c}" for c in allc)
    p_list = ", ".join(f"p_{c}" for c in allc)
    return f"""
WITH lines AS (
  SELECT DISTINCT extract_id, {cols} FROM {table}
), runs AS (
  SELECT extract_id, CAST(row_number() OVER (ORDER BY extract_id) AS INTEGER) AS seq
  FROM (SELECT DISTINCT extract_id FROM lines)
), r AS (
  SELECT l.*, runs.seq, {ident} FROM lines l JOIN runs USING (extract_id)
), k AS (
  SELECT r.*, lag(seq) OVER w AS prev_seq, lead(seq) OVER w AS next_seq, lag(mv) OVER w AS prev_mv
  FROM r WINDOW w AS (PARTITION BY {part} ORDER BY seq)
), c AS (
  SELECT *, CASE WHEN prev_seq IS NULL OR prev_seq <> seq - 1 THEN 'insert'
                 WHEN {same_val} THEN 'unchanged' ELSE 'update' END AS kind
  FROM k
), s AS (
  SELECT *, max(CASE WHEN kind <> 'unchanged' THEN seq END)
            OVER (PARTITION BY {part} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_seq
  FROM c
), present0 AS (
  SELECT s.extract_id, s.seq, s.kind, s.prev_seq, s.next_seq, s.mk, {n_cols}, {s_cols}
  FROM s JOIN r b ON {same_key} AND b.seq = s.start_seq
), present AS (
  SELECT extract_id, seq, kind AS change_type, {pres_keys}, next_seq, {n_list}, {s_list}, {o_cols}, {p_cols}
  FROM present0 WINDOW w AS (PARTITION BY mk ORDER BY seq)
), events AS (
  SELECT extract_id, seq, change_type, {", ".join(keys)}, {n_list}, {s_list}, {o_list}, {p_list} FROM present
  UNION ALL
  SELECT runs.extract_id, p.seq + 1 AS seq, 'delete' AS change_type, {del_keys}, {del_n}, {del_s}, {del_o}, {del_p}
  FROM present p JOIN runs ON runs.seq = p.seq + 1
  WHERE p.next_seq IS NULL OR p.next_seq <> p.seq + 1
)
"""


CATALOG_KEYS = ["isbn_10"]
CATALOG_VALUES = ["title", "author", "publisher", "price", "qty_in_stock"]
CATALOG_COMPARED = ["publisher", "price", "qty_in_stock"]
STOCK_KEYS = ["warehouse_code", "bin_code", "isbn_10"]
STOCK_VALUES = ["qty_on_hand", "unit_cost", "location", "tags", "counted_at", "counted_by"]
STOCK_COMPARED = ["qty_on_hand", "unit_cost", "location", "tags"]

CATALOG_EVENTS_SQL = chain_events_sql("catalog_extracts", CATALOG_KEYS, CATALOG_VALUES, CATALOG_COMPARED)
CATALOG_DIGEST_EVENTS_SQL = chain_events_sql(
    "catalog_extracts", CATALOG_KEYS, CATALOG_VALUES, CATALOG_COMPARED, match="digest"
)
STOCK_EVENTS_SQL = chain_events_sql("stock_extracts", STOCK_KEYS, STOCK_VALUES, STOCK_COMPARED)


def emitted(prefix_rows: list[str]) -> str:
    """Columns of the reported row: the stored one for deletes, else the extract's."""
    return ", ".join(f"CASE WHEN change_type = 'delete' THEN o_{c} ELSE n_{c} END AS {c}" for c in prefix_rows)


# Catalogue extracts as a stream of deliveries applies them: each once, and none older than one already applied.
DELIVERED_IN_TIME_SQL = """(SELECT * FROM catalog_extracts WHERE extract_id IN (
  SELECT extract_id FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_id ORDER BY delivered_at, delivery_id) AS nth,
           max(extract_date) OVER (ORDER BY delivered_at, delivery_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM extract_manifest WHERE source = 'catalog'
  ) WHERE nth = 1 AND (newest IS NULL OR extract_date >= newest)))"""
