"""Drop lines that many documents share: menus, notices and other boilerplate."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import read_documents

WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is much faster and does the same where every character is ASCII.
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )


def _hashes(key: str) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def drop_common_lines(docs: DataFrame, min_documents: int, min_length: int = 1) -> DataFrame:
    """``docs`` without the lines whose key occurs in ``min_documents`` documents or more.

    Keys shorter than ``min_length`` characters always stay.  ``docs`` needs
    ``doc_id`` and ``text``; a null text is one empty line.  Each row counts as
    a document, also one that repeats another.  Returns one row per row:
    ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``, the other lines joined.

    Only hashes of lines are shuffled by line; the text moves once, with its document.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.split("text", "\n")
    wanted = F.length("key") >= min_length
    common = (
        docs.select(F.explode(F.array_distinct(F.transform(lines, line_key))).alias("key"))
        .where(wanted)
        .groupBy(*_hashes("key"))
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2")
    )
    row = ["doc_id", F.xxhash64("text").alias("text_hash")]
    dropped = (
        docs.select(*row, F.posexplode(lines).alias("place", "line"))
        .select("doc_id", "text_hash", "place", line_key(F.col("line")).alias("key"))
        .where(wanted)
        .select("doc_id", "text_hash", "place", *_hashes("key"))
        .join(common, ["h1", "h2"])
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("place").alias("dropped"))
        .alias("d")
    )
    whole = docs.select(*row, lines.alias("lines")).alias("w")
    n_lines = F.size("lines")
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    return whole.join(dropped, F.expr("w.doc_id <=> d.doc_id and w.text_hash = d.text_hash"), "left").select(
        "w.doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(kept, lambda i: F.get("lines", i))), "\n").alias("text"),
    )


def common_lines_dropped(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the lines found in ten documents or more."""
    return drop_common_lines(read_documents(spark, tables), min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
