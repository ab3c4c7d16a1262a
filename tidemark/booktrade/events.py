"""Events for consumers who need catalogue and stock together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.booktrade.chain_sql import CATALOG_EVENTS_SQL, STOCK_EVENTS_SQL
from tidemark.booktrade.tables import (
    CATALOG,
    EXTRACT,
    STOCK,
    catalog_history,
    catalog_lines,
    clean_isbn,
    extracts_by_date,
    stock_history,
    stock_rows,
    table,
)
from tidemark.operators.align import DELETE, UNCHANGED
from tidemark.operators.history import change_history, emitted_row, run_order
from tidemark.spec import ChangeSpec

DETAILS = ["title", "author", "publisher", "price"]


def enrich_stock_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every stock change with its book's details as the catalogue state of that day had them.

    The state is that after the run on the latest catalogue extract dated no later than the stock extract.
    The stored key equal to the stock's own text is taken, else the first of those that differ in
    case or outer white space only.  Both lookups find at most one book, so no change is lost or repeated.
    """
    manifest = table(spark, tables, "extract_manifest")
    runs = run_order(catalog_lines(spark, tables), EXTRACT)
    dated = manifest.where(F.col("source") == STOCK).select(EXTRACT, "extract_date").distinct()
    valid = dated.join(extracts_by_date(manifest, [STOCK, CATALOG]), "extract_date").select(EXTRACT, F.col(CATALOG).alias("run"))
    valid = valid.where(F.col("run").isin(runs))

    changes = stock_history(spark, tables).where(F.col("change_type") != UNCHANGED).select(EXTRACT, "change_type", emitted_row().alias("r"))
    columns = ["warehouse_code", "bin_code", "isbn_10", "qty_on_hand", "unit_cost"]
    # One row per stock extract.
    changes = changes.join(F.broadcast(valid), EXTRACT, "left").select(EXTRACT, "change_type", "run", *[f"r.{c}" for c in columns])
    changes = changes.withColumn("book", clean_isbn(F.col("isbn_10")))

    # A stored row holds from the run that stored it to the next one that changed its key.
    events = catalog_history(spark, tables, runs=runs).where(F.col("change_type") != UNCHANGED)
    events = events.select(clean_isbn(F.col("isbn_10")).alias("stored_book"), "isbn_10", F.col(EXTRACT).alias("since"), "stored").repartition("stored_book")
    until = F.lead("since").over(Window.partitionBy("stored_book", "isbn_10").orderBy("since"))
    details = F.struct("stored.isbn_10", *[f"stored.{c}" for c in DETAILS])
    versions = events.select("stored_book", "since", until.alias("until"), details.alias("stored")).where("stored.isbn_10 is not null")

    held = F.expr("book = stored_book and since <= run and (until is null or run < until)")
    found = changes.join(versions, held, "left")
    best = F.min(F.when(F.col("since").isNotNull(), F.struct((F.col("stored.isbn_10") != F.col("isbn_10")).alias("drifted"), "stored")))
    found = found.groupBy("book", EXTRACT, "change_type", *columns).agg(best["stored"].alias("match"))
    return found.select(EXTRACT, "change_type", *columns, F.col("match").isNotNull().alias("listed"), *[F.col("match")[c].alias(c) for c in DETAILS])


def book_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One document per date and catalogued book, with its stock per warehouse, from the extracts valid on that date."""
    days = extracts_by_date(table(spark, tables, "extract_manifest"), [CATALOG, STOCK]).toDF("extract_date", "catalog_extract", "stock_extract")
    clean = clean_isbn(F.col("isbn_10"))
    # The key text that is already clean counts, else the first one.
    first = F.min(F.struct((F.col("isbn_10") != F.col("isbn")).alias("drifted"), "isbn_10", *DETAILS))
    # Books meet their stock and, later, their documents of other dates by number alone, so they are shuffled once.
    lines = catalog_lines(spark, tables).select(F.col(EXTRACT).alias("catalog_extract"), clean.alias("isbn"), "isbn_10", *DETAILS)
    books = lines.repartition("isbn").groupBy("isbn", "catalog_extract").agg(first.alias("book"))
    bins = stock_rows(spark, tables).select(F.col(EXTRACT).alias("stock_extract"), "warehouse_code", "bin_code", "isbn_10", "qty_on_hand").distinct()
    held = bins.groupBy("stock_extract", clean.alias("isbn"), "warehouse_code").agg(F.sum(F.coalesce("qty_on_hand", F.lit(0))).alias("qty"))
    # One entry per warehouse, then one per extract.
    held = held.groupBy("stock_extract", "isbn").agg(F.sort_array(F.collect_list(F.struct("warehouse_code", "qty"))).alias("stock"))
    held = held.groupBy("isbn").agg(F.map_from_entries(F.collect_list(F.struct("stock_extract", "stock"))).alias("held"))
    documents = books.join(F.broadcast(days), "catalog_extract").join(held, "isbn", "left")
    stock = F.coalesce(F.col("held")[F.col("stock_extract")], F.array().cast(held.schema["held"].dataType.valueType))
    return documents.select("extract_date", F.col("isbn").alias("isbn_10"), *[F.col("book")[c].alias(c) for c in DETAILS], stock.alias("stock"))


def publish_book_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What to send to a search index of books: on each date, the documents to put and those to remove.

    A date's documents are compared with those of the date before like two
    extracts of one source, so sending all rows in the order of dates always leaves the latest documents.
    """
    manifest = table(spark, tables, "extract_manifest").where(F.col("source").isin(CATALOG, STOCK))
    dates = [r[0] for r in manifest.select("extract_date").distinct().orderBy("extract_date").collect()]
    columns = ["isbn_10", *DETAILS, "stock"]
    history = change_history(book_documents(spark, tables), ChangeSpec.of(columns, keys=["isbn_10"]), "extract_date", runs=dates)
    changed = history.where(F.col("change_type") != UNCHANGED)
    action = F.when(F.col("change_type") == DELETE, F.lit("remove")).otherwise(F.lit("put"))
    return changed.select("extract_date", action.alias("action"), "isbn_10", *[F.col("new")[c].alias(c) for c in columns[1:]])


# DuckDB statements of the same rows, over the tables as views of their names.
_CLEAN = "upper(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"
_DAYS_SQL = """(
  SELECT d.extract_date,
         (SELECT max_by(extract_id, (extract_date, extract_id)) FROM extract_manifest m WHERE source = 'catalog' AND m.extract_date <= d.extract_date) AS catalog_extract,
         (SELECT max_by(extract_id, (extract_date, extract_id)) FROM extract_manifest m WHERE source = 'stock' AND m.extract_date <= d.extract_date) AS stock_extract
  FROM (SELECT DISTINCT extract_date FROM extract_manifest WHERE source IN ('catalog', 'stock')) d
)"""

ENRICH_STOCK_CHANGES_SQL = f"""
WITH changes AS (
  SELECT * FROM ({STOCK_EVENTS_SQL}
    SELECT extract_id, change_type, warehouse_code, bin_code, isbn_10,
           CASE WHEN change_type = 'delete' THEN o_qty_on_hand ELSE n_qty_on_hand END AS qty_on_hand,
           CASE WHEN change_type = 'delete' THEN o_unit_cost ELSE n_unit_cost END AS unit_cost
    FROM events WHERE change_type <> 'unchanged')
), books AS (
  SELECT * FROM ({CATALOG_EVENTS_SQL}
    SELECT extract_id AS catalog_extract, s_isbn_10 AS stored, s_title AS title, s_author AS author, s_publisher AS publisher, s_price AS price
    FROM events WHERE change_type <> 'delete')
), matched AS (
  SELECT c.*, b.*, row_number() OVER (
           PARTITION BY c.extract_id, c.warehouse_code, c.bin_code, c.isbn_10 ORDER BY stored = isbn_10 DESC, encode(stored)) AS nth
  FROM changes c
  LEFT JOIN (SELECT DISTINCT extract_id, extract_date FROM extract_manifest WHERE source = 'stock') m USING (extract_id)
  LEFT JOIN {_DAYS_SQL} d USING (extract_date)
  LEFT JOIN books b ON b.catalog_extract = d.catalog_extract AND {_CLEAN.format("b.stored")} = {_CLEAN.format("c.isbn_10")}
)
SELECT extract_id, change_type, warehouse_code, bin_code, isbn_10, qty_on_hand, unit_cost, stored IS NOT NULL AS listed, title, author, publisher, price
FROM matched WHERE nth = 1
"""

PUBLISH_BOOK_DOCUMENTS_SQL = f"""
WITH days AS (SELECT *, row_number() OVER (ORDER BY extract_date) AS day FROM {_DAYS_SQL}),
books AS (
  SELECT * FROM (
    SELECT extract_id AS catalog_extract, {_CLEAN.format("isbn_10")} AS isbn, title, author, publisher, price,
           row_number() OVER (PARTITION BY extract_id, isbn ORDER BY isbn_10 <> isbn, encode(isbn_10)) AS nth
    FROM (SELECT DISTINCT * FROM catalog_extracts)
  ) WHERE nth = 1
), held AS (
  SELECT stock_extract, isbn, list({{'warehouse_code': warehouse_code, 'qty': qty}} ORDER BY encode(warehouse_code)) AS stock
  FROM (SELECT extract_id AS stock_extract, {_CLEAN.format("isbn_10")} AS isbn, warehouse_code, CAST(sum(coalesce(qty_on_hand, 0)) AS BIGINT) AS qty
        FROM (SELECT DISTINCT * FROM stock_extracts) GROUP BY ALL)
  GROUP BY ALL
), documents AS (
  SELECT day, extract_date, isbn, {{'title': title, 'author': author, 'publisher': publisher, 'price': price, 'stock': coalesce(stock, [])}} AS document
  FROM days JOIN books USING (catalog_extract) LEFT JOIN held USING (stock_extract, isbn)
), compared AS (
  SELECT coalesce(n.day, o.day + 1) AS day, coalesce(n.isbn, o.isbn) AS isbn_10, n.document AS new, o.document AS old
  FROM documents n FULL JOIN documents o ON n.isbn = o.isbn AND n.day = o.day + 1
)
SELECT extract_date, CASE WHEN new IS NULL THEN 'remove' ELSE 'put' END AS action, isbn_10,
       new.title AS title, new.author AS author, new.publisher AS publisher, new.price AS price, new.stock AS stock
FROM compared JOIN days USING (day) WHERE new IS DISTINCT FROM old
"""
