import hashlib
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, packing, token_counts, token_files
from tidemark.llm.encoding import library_encoder, split_words, tokenizer_file
from tidemark.llm.words import Texts

JSON, RANKS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_50k.tiktoken")
# Made-up texts with odd white space, scripts and long runs.
ODD = [None, "", " ", "a", "  two  spaces \n\n and\tlines \r\n", "it's we'll I'D 12345 ½", "naïve 東京 😀😀  x y", "<|endoftext|> is text", "x" * 3000, "ab " * 2000, "\0 null \0\0", "\x1c \x85 separators"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(JSON)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ranked():
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def odd_docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)], "doc_id long, text string, ids string, start int")


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t's\0aBé1.東\u00a0\u3000\u2003\x85\x1c«"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_words_are_encoded_as_the_whole_text(library, ranked, text):
    column = pa.array([text, None, "b", text])
    words, begin = split_words(Texts(column))
    assert ["".join(words[a:b].to_pylist()) for a, b in zip(begin.tolist(), begin.tolist()[1:])] == [text, "", "b", text]
    assert library_encoder(JSON).ids(column) == [packed(library(t)) for t in (text, "", "b", text)]
    assert byte_bpe.rank_encoder(RANKS).ids(column) == [packed(ranked(t)) for t in (text, "", "b", text)]


def test_encoders_forget_old_words(texts, library):
    encoder = library_encoder.__wrapped__(JSON)
    encoder.max_words = 500
    for text in list(texts.values())[:50]:
        assert encoder.ids(pa.array([text])) == [packed(library(text))]
        assert len(encoder) < 500 + 2 * len(text.split()) + 10


def test_segment_tree_merges_long_pieces(ranked):
    rng = random.Random(1)
    ranks = byte_bpe.read_ranks(RANKS)
    for text in ["a" * 5000, "".join(rng.choice("etaoin") for _ in range(4000)), "é" * 501]:
        assert byte_bpe.encode_piece(text.encode(), ranks) == ranked(text)


@pytest.mark.parametrize("size", [2, 8, 64])
def test_trees_of_many_pieces_merge_alike(size):
    rng = random.Random(size)
    ranks = byte_bpe.read_ranks(RANKS)
    pieces = ["".join(rng.choices("aaetoinsé", k=rng.randint(1, size))).encode()[:size] for _ in range(2000)]
    whole = [piece for piece in pieces if piece not in ranks]
    assert byte_bpe.encode_pieces(whole, size, byte_bpe.Pairs(ranks)) == [packed(byte_bpe.encode_piece(piece, ranks)) for piece in whole]


def test_odd_texts_encode_and_decode(spark, ranked):
    rows = byte_bpe.with_decoded_bytes(byte_bpe.with_token_ids(odd_docs(spark), RANKS), RANKS).collect()
    assert {(r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in rows} == {(i, packed(ranked(t or "")), (t or "").encode()) for i, t in enumerate(ODD)}


def test_given_documents_encode_and_decode(spark, tables, texts, ranked):
    want = {(d, len(ids := ranked(t)), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256(t.encode()).hexdigest()) for d, t in texts.items()}
    assert {tuple(r) for r in byte_bpe.encoded_and_decoded(spark, tables).collect()} == want


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 100_000)), min_size=1, max_size=2000))
def test_blocks_round_trip(ids):
    assert token_files.decode_block(*token_files.encode_block(np.array(ids, np.uint32)), len(ids)).tolist() == ids


def test_wide_blocks_round_trip():
    ids = np.random.default_rng(0).permutation(200_001)
    assert (token_files.decode_block(*token_files.encode_block(ids), len(ids)) == ids).all()


def test_given_documents_in_token_files(spark, tables, texts, library, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 20_000)
    start, want = 0, set()
    for d in sorted(texts):
        ids = [*library(texts[d]), 2]
        want.add((d, start, len(ids), crc32(packed(ids))))
        start += len(ids)
    assert {tuple(r) for r in token_files.document_token_ids(spark, tables).collect()} == want


def test_odd_rows_in_token_files(spark, library, tmp_path):
    docs = odd_docs(spark).selectExpr("nullif(doc_id % 7, 3) as doc_id", "text").repartition(3)
    token_files.write_token_files(docs, f"{tmp_path}/some", JSON, 2)
    got = sorted((r.doc_id or -1, bytes(r.ids)) for r in token_files.read_token_files(spark, f"{tmp_path}/some").collect())
    assert got == sorted((-1 if i % 7 == 3 else i % 7 or -1, packed([*library(t), 2])) for i, t in enumerate(ODD))
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", JSON, 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_separators_across_blocks(spark):
    """Made-up files in which documents cross blocks, end at their edges or are empty."""
    rng = random.Random(2)
    rows, want = [], set()
    for file in range(3):
        ids = [rng.choice([9, 9, 1, 2, 3]) if file else 1 for _ in range(95)] + [9]
        rows += [(file, b, bytearray(np.array(ids[b * 8 : b * 8 + 8], "<u4").tobytes())) for b in range(12)]
        start = 0
        for place, end in enumerate(i for i, x in enumerate(ids) if x == 9):
            want.add((file, place, start, end - start))
            start = end + 1
    blocks = spark.createDataFrame(rows, "file int, block long, ids binary").repartition(4)
    assert {tuple(r) for r in token_counts.count_by_separator(blocks, 9, 8).collect()} == want


def test_token_counts_of_given_and_odd_documents(spark, tables, texts, library):
    got = {(r.doc_id, r.n_tokens) for r in token_counts.document_token_counts(spark, tables).collect()}
    assert got == {(d, len(library(t))) for d, t in texts.items()}
    flat = token_counts.write_flat_tokens(odd_docs(spark), JSON, 50256)
    counts = token_counts.count_by_separator(flat.where("octet_length(ids) > 0"), 50256).collect()
    assert sorted(r.n_tokens for r in counts) == sorted(len(library(t)) for t in ODD)
    assert token_counts.write_flat_tokens(odd_docs(spark).limit(0), JSON, 50256).count() == 0


def test_flat_tokens_lie_in_small_rows(spark, library):
    """Rows of whole megabytes would fill the memory of the tasks that write and read them."""
    texts = ["one two three " * 40_000, "", None, "four " * 9_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    blocks = token_counts.write_flat_tokens(docs, JSON, 50256).where("octet_length(ids) > 0")
    rows = blocks.orderBy("block").collect()
    assert max(len(r.ids) for r in rows) <= 1 << 16 and [r.block for r in rows] == list(range(len(rows)))
    assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == [i for t in texts for i in [*library(t), 50256]]
    assert sorted(r.n_tokens for r in token_counts.count_by_separator(blocks, 50256).collect()) == sorted(len(library(t)) for t in texts)


def check_packing(rows, ids_of, capacity, partitions):
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append((r.start, r))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    assert set(by_doc) == set(ids_of)
    for d, pieces in by_doc.items():
        at = 0
        for start, r in sorted(pieces, key=lambda p: p[0]):
            part = ids_of[d][start : start + r.length]
            assert start == at and r.doc_tokens == len(ids_of[d]) and r.ids_crc32 == crc32(packed(part))
            at += r.length
        assert at == len(ids_of[d])
    assert len(by_sequence) * capacity - sum(map(len, ids_of.values())) < capacity * partitions


def test_odd_and_given_documents_packed(spark, tables, texts, library):
    odd = packing.pack_documents(odd_docs(spark).coalesce(1), JSON, 64).selectExpr("*", "crc32(ids) ids_crc32").collect()
    check_packing(odd, {i: [*library(t), 0] for i, t in enumerate(ODD)}, 64, 1)
    assert packing.pack_documents(odd_docs(spark).limit(0), JSON).count() == 0
    check_packing(packing.packed_pieces(spark, tables).collect(), {d: [*library(t), 0] for d, t in texts.items()}, 1024, 4)


def test_pieces_go_to_the_cheapest_sequence_with_room():
    """The fourth text has room in both sequences; the first holds one long text, which costs more than two halves."""
    pieces = packing.assign(np.array([20, 70, 40, 30, 40]), 100)
    assert [(text, length, sequence) for text, _, length, sequence, _ in pieces] == [(1, 70, 0), (2, 40, 1), (4, 40, 1), (3, 30, 0), (0, 20, 1)]
