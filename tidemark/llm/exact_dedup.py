"""Exact copies, found by progressive refinement: length, then a short prefix, then the whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import read_documents, written

PREFIX = 64


def _grouped(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``row`` (``doc_id`` and the columns ``carry``), ``keep_id``, ``group_size`` and ``kept`` of each row.

    A whole text is hashed only if another one has its length and its first
    characters.  Rows of such texts alone take part in the last grouping.
    """
    carry = [c for c in carry if c != "doc_id"]
    length, prefix = F.octet_length(F.coalesce("text", F.lit(""))), F.xxhash64(F.substring(F.coalesce("text", F.lit("")), 1, PREFIX))
    level = docs.select(length.alias("length"), prefix.alias("prefix"))
    lengths = level.groupBy("length").agg(F.count("*").alias("rows")).where("rows > 1").select("length")
    alike = level.join(lengths, "length").groupBy("length", "prefix").agg(F.count("*").alias("rows")).where("rows > 1")
    alike = alike.select("length", "prefix").alias("a")

    text, rest = (F.col("row.text"), []) if "text" in carry else (F.col("text"), ["text"])
    rows = docs.select(F.struct("doc_id", *[F.col(f"`{c}`") for c in carry]).alias("row"), *rest, length.alias("length"), prefix.alias("prefix")).alias("t")
    digest = F.when(F.col("a.length").isNotNull(), F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest")
    rows = rows.join(alike, F.expr("t.length = a.length and t.prefix = a.prefix"), "left").select("row", digest)
    rows = written(rows.withColumn("place", F.monotonically_increasing_id()), "copies")

    candidates = rows.where("digest is not null")
    groups = candidates.groupBy("digest").agg(F.max(F.struct("row.doc_id", "place")).alias("last"), F.count("*").alias("group_size"))
    grouped = candidates.join(groups, "digest").select(
        "row", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("last.place")).alias("kept")
    )
    alone = rows.where("digest is null").select("row", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return grouped.union(alone)


def exact_copies(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Group the rows of ``docs`` whose texts are identical; a null text counts as empty.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per row: ``doc_id``,
    the columns named in ``carry``, ``keep_id`` (largest ``doc_id`` of the
    group), ``group_size`` and ``kept`` (true for exactly one row of each
    group, also where rows repeat their ``doc_id``; null ids count as smallest).
    These three replace columns of ``carry`` that have their names.
    """
    carry = [c for c in carry or [] if c.lower() not in ("keep_id", "group_size", "kept")]
    return _grouped(docs, carry).select("row.*", "keep_id", "group_size", "kept")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one that :func:`exact_copies` keeps, and all columns as they are."""
    return _grouped(docs, docs.columns).where("kept").select(*[F.col("row")[c].alias(c) for c in docs.columns])


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with the copy of its text that stays, and a digest of the text."""
    docs = read_documents(spark, tables).withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_copies(docs, ["text_sha256"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
