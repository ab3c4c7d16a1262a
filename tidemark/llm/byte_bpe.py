"""Byte-level BPE by merge ranks: a segment tree finds the next merge of each piece of text."""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import IDS, TextEncoder, binary, encoded_slices, id_type, tokenizer_file
from tidemark.llm.staging import read_documents

# Texts are split by this pattern; no merge crosses from one match into the next.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = 1 << 62
# Pieces of up to so many bytes are encoded together, so many at once.
MAX_ROW = 64
ROWS = 10_000


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the pair of neighbours with the lowest rank, the leftmost of equals, until no pair has a rank.

    The leaves of the tree stand for the bytes.  A leaf holds the rank of the
    pair that starts there, every node above the lowest of its leaves.  A merge
    changes three leaves and the nodes above them.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << n.bit_length()
    get = ranks.get
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    after = list(range(1, n + 2))
    before = list(range(-1, n + 1))
    while (top := tree[1]) != _NONE:
        at = top % size
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        changed = [(gone, None), (at, get(piece[at : after[end]]) if end < n else None)]
        if at:
            left = before[at]
            changed.append((left, get(piece[left:end])))
        for leaf, rank in changed:
            i = size + leaf
            tree[i] = _NONE if rank is None else rank * size + leaf
            while i > 1:
                a, b = tree[i], tree[i ^ 1]
                low = a if a < b else b
                i >>= 1
                if tree[i] == low:
                    break
                tree[i] = low
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : after[at]]])
        at = after[at]
    return out


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, one base64 token and its rank to a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Pairs:
    """The rank of two neighbouring tokens, for arrays of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.n = max(ranks.values()) + 2
        pairs = {
            ranks[token[:i]] * self.n + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs))
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()])
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.n + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)


def encode_pieces(pieces: list[bytes], size: int, pairs: Pairs) -> list[bytes]:
    """Merge as ``encode_piece`` in many pieces of up to ``size`` bytes, a power of two; little-endian 32-bit ids.

    Each row of an array is the tree of one piece, and each step makes the next merge in all rows that have one.
    """
    n = np.array([len(piece) for piece in pieces])
    place = np.arange(size + 1)
    inside = place < n[:, None]
    token = np.full(inside.shape, pairs.n - 1)
    token[inside] = pairs.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.minimum(place + 1, n[:, None])
    before = np.tile(place - 1, (len(pieces), 1))
    tree = np.full((len(pieces), 2 * size), _NONE)

    def keyed(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(rank == _NONE, _NONE, rank * size + at)

    tree[:, size:] = keyed(pairs(token[:, :-1], token[:, 1:]), place[:-1])
    level = size
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    row = np.arange(len(pieces))
    while len(row := row[tree[row, 1] != _NONE]):
        rank, at = np.divmod(tree[row, 1], size)
        gone = after[row, at]
        end = after[row, gone]
        token[row, at], inside[row, gone] = rank, False
        after[row, at], before[row, end] = end, at
        tree[row, size + gone] = _NONE
        tree[row, size + at] = keyed(pairs(rank, token[row, end]), at)
        has_left = at > 0
        of, left = row[has_left], before[row, at][has_left]
        tree[of, size + left] = keyed(pairs(token[of, left], rank[has_left]), left)
        rows, node = np.concatenate((row, row, of)), size + np.concatenate((gone, at, left))
        for _ in range(size.bit_length() - 1):
            tree[rows, node >> 1] = np.minimum(tree[rows, node], tree[rows, node ^ 1])
            node >>= 1
    data, cuts = token[inside].astype(IDS).tobytes(), [0, *(np.cumsum(inside.sum(axis=1)) * IDS.itemsize).tolist()]
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@cache
def rank_encoder(path: str) -> TextEncoder:
    ranks, find = read_ranks(path), regex.compile(PIECES).findall
    pairs = Pairs(ranks)

    def encode_words(words: list[str]) -> list[bytes]:
        split = [[piece.encode() for piece in find(word)] for word in words]
        known, by_size = {}, defaultdict(list)
        for piece in set(chain.from_iterable(split)):
            if piece in ranks or len(piece) > MAX_ROW:
                known[piece] = np.array(encode_piece(piece, ranks), IDS).tobytes()
            else:
                by_size[1 << (len(piece) - 1).bit_length()].append(piece)
        for size, pieces in by_size.items():
            for k in range(0, len(pieces), ROWS):
                part = pieces[k : k + ROWS]
                known.update(zip(part, encode_pieces(part, size, pairs)))
        return [b"".join(map(known.__getitem__, x)) for x in split]

    # Encoding and decoding run side by side in processes of their own, so each may remember less.
    return TextEncoder(encode_words, max_words=300_000)


def with_token_ids(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit) of ``docs``; a null text is empty.  ``ranks``: path of a rank file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids in encoded_slices(batches, rank_encoder(ranks)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), binary(ids)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type(docs)}, ids binary")


def with_decoded_bytes(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in read_ranks(ranks).items()}.__getitem__
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = np.frombuffer(one.column("ids")[0].as_py(), IDS)
                yield pa.RecordBatch.from_arrays([*one.columns, binary([b"".join(map(token, ids.tolist()))])], [*one.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type(encoded)}, ids binary, decoded binary")


def encoded_and_decoded(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    both = with_decoded_bytes(with_token_ids(read_documents(spark, tables), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return both.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
