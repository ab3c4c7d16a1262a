"""Access to the book trade's extract tables and their declared roles.

Every job takes the folder holding the tables (``<folder>/<name>.parquet``).
Three sources deliver daily full extracts: ``catalog`` (the book catalogue),
``stock`` (stock per warehouse bin) and ``partner`` (a partner's CSV files,
kept as raw lines).  ``role_specs`` declares each source's columns and roles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import col
from tidemark.operators.history import change_history
from tidemark.spec import ChangeSpec, spec_from_roles

CATALOG, STOCK, PARTNER = "catalog", "stock", "partner"
EXTRACT = "extract_id"

# Extract ids are yyyymmdd * 100 + source number (1 catalogue, 2 stock, 3 partner).
# Default extracts of the jobs that compare or inspect particular days.
OLD_EXTRACT = 2026030501
NEW_EXTRACT = 2026030601
FIRST_EXTRACT = 2026030201
LAST_EXTRACT = 2026030901

# Chains refuse an extract holding fewer than half the stored keys (a truncated delivery).
MIN_SIZE_RATIO = 0.5


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def roles(spark: SparkSession, tables: str, source: str) -> ChangeSpec:
    """A source's declared roles."""
    return spec_from_roles(table(spark, tables, "role_specs"), source)


def catalog_lines(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "catalog_extracts")


def stock_rows(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "stock_extracts")


def extracts_by_date(manifest: DataFrame, sources: Sequence[str]) -> DataFrame:
    """For every ``extract_date`` of ``sources``, each source's latest extract dated no later, in a column of its name."""
    newest = [F.max(F.when(F.col("source") == s, F.col(EXTRACT))).alias(s) for s in sources]
    days = manifest.where(F.col("source").isin(*sources)).groupBy("extract_date").agg(*newest)
    # One row per date.
    so_far = Window.orderBy("extract_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("extract_date", *[F.last(s, ignorenulls=True).over(so_far).alias(s) for s in sources])


def clean_isbn(isbn: Column) -> Column:
    """A book number without outer white space and in upper case, since the catalogue's key text drifts."""
    return F.upper(F.regexp_replace(isbn, r"^\s+|\s+$", ""))


def extract(lines: DataFrame, extract_id: int) -> DataFrame:
    """Distinct rows of one extract, without the extract id."""
    return lines.where(col(EXTRACT) == F.lit(extract_id)).drop(EXTRACT).distinct()


def catalog_history(spark: SparkSession, tables: str, compare: str = "exact", runs=None) -> DataFrame:
    """Every catalogue capture run in extract order, as history events."""
    return change_history(catalog_lines(spark, tables), roles(spark, tables, CATALOG), EXTRACT, compare, runs)


def stock_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every stock capture run in extract order, as history events."""
    return change_history(stock_rows(spark, tables), roles(spark, tables, STOCK), EXTRACT)
