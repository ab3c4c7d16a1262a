"""Token counts of documents in flat token files without an index, found by their separators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import IDS, binary, encoded_slices, id_type, library_encoder, tokenizer_file
from tidemark.llm.staging import read_documents, written

# Parquet looks at the size of what it holds once in 100 rows and reads 4,096 rows at a time, so rows must be small.
BLOCK_IDS = 1 << 11


def _flat(tokenizer: str, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), np.array([separator], IDS).tobytes()
        file, block, place, rest = TaskContext.get().partitionId(), 0, 0, np.empty(0, IDS)

        def rows(ids: np.ndarray, names: pa.Array) -> pa.RecordBatch:
            # Names of the texts go with the first block; the ids are cut without regard to texts.
            blocks = [ids[i : i + BLOCK_IDS].tobytes() for i in range(0, len(ids), BLOCK_IDS)] or [b""]
            n = len(blocks)
            lists = pa.ListArray.from_arrays(pa.array([0] + [len(names)] * n, pa.int32()), names)
            columns = {
                "file": pa.array([file] * n, pa.int32()), "block": pa.array(range(block, block + n), pa.int64()),
                "ids": binary(blocks), "place": pa.array([place] * n, pa.int64()), "doc_ids": lists,
            }
            return pa.RecordBatch.from_pydict(columns)

        part = None
        for part, encoded in encoded_slices(batches, encoder, end):
            rest = np.concatenate((rest, np.frombuffer(b"".join(encoded), IDS)))
            names, full = part.column("doc_id"), len(rest) // BLOCK_IDS
            yield rows(rest[: full * BLOCK_IDS], names)
            block, place, rest = block + full, place + len(names), rest[full * BLOCK_IDS :]
        if len(rest):
            yield rows(rest, part.column("doc_id")[:0])

    return run


def write_flat_tokens(docs: DataFrame, tokenizer: str, separator: int) -> DataFrame:
    """Token ids of ``docs`` end to end, in blocks of equal size that documents may cross; a null text is empty.

    Rows: ``file``, ``block`` and ``ids`` (little-endian 32-bit).  Some rows
    also hold ``doc_ids``, the names of the file's documents from number ``place`` on; their ids may be empty.
    """
    schema = f"file int, block long, ids binary, place long, doc_ids array<{id_type(docs)}>"
    return written(docs.select("doc_id", "text").mapInArrow(_flat(tokenizer, separator), schema), "flat-tokens")


def _find(separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.frombuffer(x, IDS) == separator) for x in batch.column("ids").to_pylist()]
            ends = pa.array(found, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("block"), ends], ["file", "block", "ends"])

    return run


def count_by_separator(blocks: DataFrame, separator: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Documents in flat token files: ``file``, ``place`` (from 0), ``start`` and ``n_tokens`` without the separator.

    ``blocks``: ``file``, ``block`` (from 0) and ``ids``, ``block_ids`` of them
    in each block but the last of a file.  Blocks are searched on their own;
    running totals over one row per block then tell each block how many
    separators come before it and where the last of them is.  Ids after a file's
    last separator belong to no finished document and are not reported.
    """
    found = written(blocks.select("file", "block", "ids").mapInArrow(_find(separator), "file int, block long, ends array<long>"), "separators")
    offset = F.col("block") * block_ids
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.select("file", "block", F.size("ends").alias("n"), (offset + F.array_max("ends")).alias("last"))
    totals = totals.select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last")
    )
    starts = F.concat(F.array("last"), F.transform("ends", lambda e: e + offset))
    spans = F.zip_with(starts, F.transform("ends", lambda e: e + offset), lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("n_tokens")))
    return (
        found.join(totals, ["file", "block"])
        .select("file", "before", F.posexplode(spans).alias("at", "span"))
        .where("span.n_tokens is not null")
        .select("file", (F.col("before") + F.col("at")).alias("place"), "span.start", "span.n_tokens")
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of each document, counted in flat token files of the corpus."""
    separator = 50256
    flat = write_flat_tokens(read_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), separator)
    names = flat.select("file", "place", F.posexplode("doc_ids").alias("at", "doc_id")).select("file", (F.col("place") + F.col("at")).alias("place"), "doc_id")
    counts = count_by_separator(flat.where("octet_length(ids) > 0"), separator)
    return names.join(counts, ["file", "place"]).select("doc_id", "file", "place", "start", "n_tokens")
