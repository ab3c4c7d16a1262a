"""Pack documents into training sequences of one length with balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import IDS, binary, encoded_slices, id_type, library_encoder, tokenizer_file
from tidemark.llm.staging import read_documents

# Sequences filled at once.  Only the last rows of such a batch need padding.
BATCH_SEQUENCES = 512


def attention_cost(length: int, capacity: int) -> float:
    """Estimated cost of a piece: its tokens, plus its pairs of tokens relative to a full sequence."""
    return length + length * length / capacity


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place texts in sequences: ``(text, start, length, sequence, offset)`` for each piece.

    Full pieces take a sequence each.  What is left of the texts is placed by
    descending cost, each in the sequence with the lowest cost so far among
    those with room.  If none has room for all of it, it is cut to fill the
    cheapest ones.  All sequences together lack less than one to be full.
    """
    pieces, used = [], 0
    for text, length in enumerate(lengths.tolist()):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((text, start, capacity, used, 0))
            used += 1
    rest = lengths % capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for text in np.argsort(-rest, kind="stable").tolist():
        start, left = int(lengths[text] - rest[text]), int(rest[text])
        while left:
            fits = room >= left
            to = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            length = min(left, int(room[to]))
            pieces.append((text, start, length, used + to, capacity - int(room[to])))
            room[to] -= length
            cost[to] += attention_cost(length, capacity)
            start, left = start + length, left - length
    return pieces


def _pack(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), np.array([end_id], IDS).tobytes()
        # Each task numbers its sequences in a range of its own.
        first = TaskContext.get().partitionId() << 40
        docs, ids, held = [], [], 0

        def packed() -> tuple[pa.RecordBatch, int]:
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // IDS.itemsize
            text, start, length, sequence, offset = np.array(assign(lengths, capacity), np.int64).reshape(-1, 5).T
            spans = zip(text.tolist(), (start * IDS.itemsize).tolist(), ((start + length) * IDS.itemsize).tolist())
            columns = {
                "doc_id": pa.concat_arrays(docs).take(pa.array(text)),
                "start": start, "length": length, "doc_tokens": lengths[text], "sequence_id": first + sequence, "offset": offset,
                "ids": binary([ids[t][a:b] for t, a, b in spans]),
            }
            return pa.RecordBatch.from_pydict(columns), int(sequence.max()) + 1

        for part, encoded in encoded_slices(batches, encoder, end):
            docs.append(part.column("doc_id"))
            ids += encoded
            held += sum(map(len, encoded))
            if held >= BATCH_SEQUENCES * capacity * IDS.itemsize:
                out, used = packed()
                yield out
                first, docs, ids, held = first + used, [], [], 0
        if ids:
            yield packed()[0]

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the token ids of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity``.

    Every text is closed by ``end_id``; a null text is empty.  Returns one row
    per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian 32-bit).  A sequence holds pieces from one input
    partition, so nothing is shuffled; each partition leaves less than one
    sequence of padding for every ``BATCH_SEQUENCES``.  ``docs`` should be read from
    files, so that a repeated task sees its rows in the same order.
    """
    schema = f"doc_id {id_type(docs)}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer, capacity, end_id), schema)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
