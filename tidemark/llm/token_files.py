"""Token files: ids ranked by frequency, in one to four bytes each, with their lengths in separate control bytes.

A file is a Parquet part of blocks, in ascending order of documents.  A block
holds the ids of consecutive documents and can be decoded alone:

- ``vocabulary``: the block's distinct ids, most frequent first.  An id is
  written as its place in this list, so frequent ids take one byte.
- ``control``: two bits per id, its number of bytes less one, four ids to a byte.
- ``data``: those bytes of all ids, lowest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import IDS, binary, encoded_slices, id_type, library_encoder, tokenizer_file
from tidemark.llm.staging import read_documents
from tidemark.plans.workspace import new_job_folder

BLOCK_IDS = 1 << 20

# For each control byte, which of the 16 places of four 32-bit ids are filled from the data.
_FILLED = (np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]).reshape(256, 16)


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(vocabulary, control, data)`` of an array of ids."""
    counts = np.bincount(ids)
    vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    place = np.zeros(len(counts), IDS)
    place[vocabulary] = np.arange(len(vocabulary))
    codes = np.zeros(-(-len(ids) // 4) * 4, IDS)
    codes[: len(ids)] = place[ids]
    extra = (codes > 0xFF).astype(np.uint8) + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return vocabulary.astype(IDS).tobytes(), control.tobytes(), codes.view(np.uint8).reshape(-1, 16)[_FILLED[control]].tobytes()


def decode_block(vocabulary: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    filled = _FILLED[np.frombuffer(control, np.uint8)]
    codes = np.zeros(filled.shape, np.uint8)
    codes[filled] = np.frombuffer(data, np.uint8)
    return np.frombuffer(vocabulary, IDS)[codes.view(IDS).ravel()[:n]]


def _write(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), np.array([end_id], IDS).tobytes()
        file, first, docs, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(x) // IDS.itemsize for x in ids]
            vocabulary, control, data = encode_block(np.frombuffer(b"".join(ids), IDS))
            names = pa.concat_arrays(docs)
            columns = {
                "file": pa.array([file], pa.int32()), "first": pa.array([first], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "vocabulary": binary([vocabulary]), "control": binary([control]), "data": binary([data]),
            }
            return pa.RecordBatch.from_pydict(columns)

        for part, encoded in encoded_slices(batches, encoder, end):
            docs.append(part.column("doc_id"))
            ids += encoded
            held += sum(map(len, encoded)) // IDS.itemsize
            if held >= BLOCK_IDS:
                yield block()
                first, docs, ids, held = first + held, [], [], 0
        if ids:
            yield block()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) in ascending order of ``doc_id``.

    Every text is closed by ``end_id``; a null text is empty.  Rows without an
    id come first; rows that share one follow each other in the order of a hash of their text.
    """
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"file int, first long, doc_ids array<{id_type(docs)}>, lengths array<long>, vocabulary binary, control binary, data binary"
    rows.mapInArrow(_write(tokenizer, end_id), schema).write.option("compression", "zstd").parquet(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            lengths = one.column("lengths").flatten().to_numpy()
            ends = np.cumsum(lengths)
            parts = (one.column(k)[0].as_py() for k in ("vocabulary", "control", "data"))
            ids = decode_block(*parts, int(ends[-1])).tobytes()
            starts = ends - lengths
            columns = {
                "doc_id": one.column("doc_ids").flatten(),
                "file": np.full(len(lengths), one.column("file")[0].as_py(), np.int32),
                "start": one.column("first")[0].as_py() + starts,
                "ids": binary([ids[a:b] for a, b in zip((starts * IDS.itemsize).tolist(), (ends * IDS.itemsize).tolist())]),
            }
            yield pa.RecordBatch.from_pydict(columns)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``doc_id``, ``file``, ``start`` (ids before it in the file) and ``ids`` (little-endian 32-bit)."""
    blocks = spark.read.parquet(folder)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(_read, f"doc_id {kind}, file int, start long, ids binary")


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of all documents and read back where each document lies, with a checksum of its ids."""
    folder = new_job_folder(spark, "tokens")
    write_token_files(read_documents(spark, tables), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    blocks = spark.read.parquet(folder)
    files = blocks.groupBy("file").agg(F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row per file.
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return read_token_files(spark, folder).select("doc_id", "file", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
