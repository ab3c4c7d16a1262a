"""Delivery reports over the extract manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.streaming.deliveries import skipped_deliveries


def stream_skipped_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries a streaming capture must not apply: redelivered extracts and late ones."""
    return skipped_deliveries(spark.read.parquet(f"{tables}/extract_manifest.parquet"))


# DuckDB statement of the skipped deliveries, over extract_manifest as a view.
STREAM_SKIPPED_DELIVERIES_SQL = """
WITH d AS (
  SELECT *,
         row_number() OVER (PARTITION BY source, extract_id ORDER BY delivered_at, delivery_id) AS nth,
         max(extract_date) OVER (PARTITION BY source ORDER BY delivered_at, delivery_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM extract_manifest
)
SELECT delivery_id, extract_id, source,
       CASE WHEN nth > 1 THEN 'redelivered' ELSE 'late' END AS reason
FROM d WHERE nth > 1 OR extract_date < newest
"""
