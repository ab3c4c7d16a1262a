"""Reports over the stock chain: its value per warehouse, and what joined keys would do to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.booktrade.chain_sql import STOCK_EVENTS_SQL
from tidemark.booktrade.tables import EXTRACT, STOCK, roles, stock_history, stock_rows
from tidemark.functions.digest import joined_text
from tidemark.functions.columns import col
from tidemark.operators.align import DELETE, INSERT, UPDATE
from tidemark.operators.history import change_history, run_order, run_table
from tidemark.operators.joined_keys import joined_key_runs, merged_texts

_COUNTS = ["inserted", "updated", "deleted", "state_rows"]


def _value(row: str) -> Column:
    """Quantity times unit cost of a stored row; 0 if either is unknown or there is no row."""
    return F.coalesce(F.col(row)["qty_on_hand"] * F.col(row)["unit_cost"], F.lit(0)).cast("decimal(38,2)")


def stock_value_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Each warehouse's stock value before and after every run, and what inserted, updated and deleted bins added."""
    kind = F.col("change_type")

    def total(amount: Column, only: str | None = None) -> Column:
        return F.sum(amount if only is None else F.when(kind == only, amount).otherwise(F.lit(0))).cast("decimal(38,2)")

    return stock_history(spark, tables).groupBy(EXTRACT, "warehouse_code").agg(
        total(_value("old")).alias("opening_value"),
        total(_value("new"), INSERT).alias("inserted_value"),
        total(_value("new") - _value("old"), UPDATE).alias("updated_value"),
        total(_value("old"), DELETE).alias("deleted_value"),
        total(_value("stored")).alias("closing_value"),
    )


def stock_digest_collision_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Runs in which joined key texts merge distinct bins, with the counts of the exact and the joined-key chain.

    Only texts that ever stand for two or more bins are followed from run to
    run; for all others both chains agree, and one pass over the history counts them.
    """
    rows, spec = stock_rows(spark, tables), roles(spark, tables, STOCK)
    runs = run_order(rows, EXTRACT)
    merged = merged_texts(rows, spec)
    order = run_table(rows, EXTRACT, runs).select(EXTRACT, F.col("_tm_seq").alias("seq"))
    text = joined_text(spec.key_columns)

    events = change_history(rows, spec, EXTRACT, runs=runs).select(EXTRACT, "change_type", text.alias("text"))
    events = events.join(merged.withColumn("merges", F.lit(True)), "text", "left")
    kinds = dict(zip(_COUNTS, (F.col("change_type") == INSERT, F.col("change_type") == UPDATE, F.col("change_type") == DELETE, F.col("change_type") != DELETE)))
    exact = events.groupBy(EXTRACT).agg(
        *[F.count(F.when(is_kind, 1)).alias(f"exact_{c}") for c, is_kind in kinds.items()],
        *[F.count(F.when(is_kind & F.col("merges").isNull(), 1)).alias(f"plain_{c}") for c, is_kind in kinds.items()],
    )

    colliding = rows.withColumn("text", text).join(merged, "text", "left_semi").join(order, EXTRACT)
    followed = joined_key_runs(colliding, spec, len(runs)).groupBy("seq").agg(F.sum("merged").alias("merged_texts"), *[F.sum(c).alias(c) for c in _COUNTS])
    found = exact.join(order, EXTRACT).join(followed.where("merged_texts > 0"), "seq")
    return found.select(
        EXTRACT, "merged_texts", *[col(f"exact_{c}") for c in _COUNTS], *[(F.col(f"plain_{c}") + F.col(c)).alias(f"digest_{c}") for c in _COUNTS]
    )


# DuckDB statement of the ledger, over stock_extracts as a view.
_AMOUNT = {row: f"coalesce({row}_qty_on_hand * {row}_unit_cost, 0)" for row in "nso"}
STOCK_VALUE_LEDGER_SQL = STOCK_EVENTS_SQL + f"""
SELECT extract_id, warehouse_code,
       CAST(sum({_AMOUNT["o"]}) AS DECIMAL(38,2)) AS opening_value,
       CAST(coalesce(sum({_AMOUNT["n"]}) FILTER (WHERE change_type = 'insert'), 0) AS DECIMAL(38,2)) AS inserted_value,
       CAST(coalesce(sum({_AMOUNT["n"]} - {_AMOUNT["o"]}) FILTER (WHERE change_type = 'update'), 0) AS DECIMAL(38,2)) AS updated_value,
       CAST(coalesce(sum({_AMOUNT["o"]}) FILTER (WHERE change_type = 'delete'), 0) AS DECIMAL(38,2)) AS deleted_value,
       CAST(sum({_AMOUNT["s"]}) AS DECIMAL(38,2)) AS closing_value
FROM events GROUP BY extract_id, warehouse_code
"""
