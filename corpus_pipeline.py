"""From raw documents to packed training sequences.

Each stage reads what the one before has left and returns the documents that
stay, with all their columns; the last returns the packed pieces.

    from corpus_pipeline import run
    run(spark, tables).write.parquet(target)

``tables`` is a folder with ``documents.parquet``.  The stages write their
results under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import tokenizer_file
from tidemark.llm.exact_dedup import without_exact_copies
from tidemark.llm.ngram_join import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import judged
from tidemark.llm.staging import read_documents, written


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without those that ``verdicts`` (``doc_id``, ``text_hash``, ``kept``) reject."""
    rejected = verdicts.where("not kept").select("doc_id", "text_hash").alias("r")
    same = F.expr("d.doc_id <=> r.doc_id and xxhash64(d.text) = r.text_hash")
    return docs.alias("d").join(rejected, same, "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are outliers in their source."""
    return _without(docs, judged(docs.withColumn("text_hash", F.xxhash64("text")), ["text_hash"]))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their five-word shingles."""
    return _without(docs, near_duplicates(docs, words=5, percent=80))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the token ids of the documents into sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024)


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_documents(spark, tables)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
