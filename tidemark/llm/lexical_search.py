"""Ranked search for words over an inverted index of all documents.

The index is a table of segments, each the postings of some thousand
documents.  A search reads it twice: for the number of documents that hold each
wanted term, and for the scores.  Within a segment, the short lists of a
query are summed at once; these sums then act as one more list beside the
long ones, of which only those ranges of documents are read whose highest
possible score can still reach the query's best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import binary
from tidemark.llm.leaders import Thresholds, best, block_numbers, leading
from tidemark.llm.staging import read_documents, written
from tidemark.llm.words import Texts, slices
from tidemark.plans.workspace import new_job_folder

SEGMENT_TERMS = 1 << 20
QUERIES_AT_ONCE = 500
# Documents whose highest possible score is checked together.
RANGE = 64
# A list is long if it names at least one document in so many.
LONG = 32

_NUMBERS, _TERMS = np.dtype("<u4"), np.dtype("<i8")
# Letters and digits of ASCII, and every character beyond ASCII.
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, in order, and how many terms each text has."""
    texts = Texts(column, lower=True)
    begin, end = texts.runs(_IN_TERM)
    return texts.hashes(begin, end).view(_TERMS), np.diff(texts.owners(begin))


def _counted(terms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of term and text number, by term and then text, with how often each occurs."""
    order = np.lexsort((texts, terms))
    terms, texts = terms[order], texts[order]
    first = np.flatnonzero(np.concatenate((np.ones(len(terms[:1]), bool), (terms[1:] != terms[:-1]) | (texts[1:] != texts[:-1]))))
    return terms[first], texts[first], np.diff(first, append=len(terms))


def _segment(docs: list[pa.Array], terms: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
    names, lengths = pa.concat_arrays(docs), np.concatenate(lengths)
    # Documents are numbered in the order of their ids, which also ranks equal scores.
    order = pc.sort_indices(names, null_placement="at_start").to_numpy()
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    term, doc, times = _counted(np.concatenate(terms), np.repeat(number, lengths))
    first = np.flatnonzero(np.diff(term, prepend=term[:1] - 1))
    columns = {
        "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names.take(pa.array(order))),
        "lengths": binary([lengths[order].astype(_NUMBERS).tobytes()]),
        "terms": binary([term[first].tobytes()]), "holders": binary([np.diff(first, append=len(term)).astype(_NUMBERS).tobytes()]),
        "docs": binary([doc.astype(_NUMBERS).tobytes()]), "times": binary([times.astype(_NUMBERS).tobytes()]),
        "n_docs": pa.array([np.count_nonzero(lengths)], pa.int64()), "n_terms": pa.array([lengths.sum()], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, terms, lengths, held = [], [], [], 0
    for part in (part for batch in batches for part in slices(batch)):
        found, counts = _terms(part.column("text"))
        docs.append(part.column("doc_id"))
        terms.append(found)
        lengths.append(counts)
        held += len(found) + len(counts)
        if held >= SEGMENT_TERMS:
            yield _segment(docs, terms, lengths)
            docs, terms, lengths, held = [], [], [], 0
    if docs:
        yield _segment(docs, terms, lengths)


def write_index(docs: DataFrame, folder: str) -> DataFrame:
    """Index every whole text of ``docs`` (``doc_id``, ``text``) under ``folder`` and return the index.

    Terms are runs of letters and digits, A-Z lower-cased; characters beyond
    ASCII count as letters.  A null text has no terms.  Rows that share a
    ``doc_id`` are separate documents.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{kind}>, lengths binary, terms binary, holders binary, docs binary, times binary, n_docs long, n_terms long"
    docs.select("doc_id", "text").mapInArrow(_index, schema).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = block_numbers()
    for part in (part for batch in batches for k in range(0, batch.num_rows, QUERIES_AT_ONCE) for part in slices(batch.slice(k, QUERIES_AT_ONCE))):
        terms, counts = _terms(part.column("text"))
        term, query, times = _counted(terms, np.repeat(np.arange(len(counts)), counts))
        columns = {"block": np.full(len(term), next(numbers)), "query": query, "item_id": part.column("item_id").take(pa.array(query)), "term": term, "times": times}
        yield pa.RecordBatch.from_pydict(columns)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a segment hold each wanted term that occurs in it."""
    for batch in batches:
        for row in range(batch.num_rows):
            terms, holders = np.frombuffer(batch.column("terms")[row].as_py(), _TERMS), np.frombuffer(batch.column("holders")[row].as_py(), _NUMBERS)
            wanted = np.sort(batch.column("wanted")[row].values.to_numpy())
            wanted = wanted[np.isin(wanted, terms)]
            columns = {"block": np.full(len(wanted), batch.column("block")[row].as_py()), "term": wanted, "holders": holders[np.searchsorted(terms, wanted)].astype(np.int64)}
            yield pa.RecordBatch.from_pydict(columns)


class _Segment:
    """The postings of the wanted terms in one segment, with what each occurrence adds to a score of weight 1."""

    def __init__(self, row: dict, wanted: np.ndarray, n_docs: int, n_terms: int):
        terms, holders, docs, times, lengths = (np.frombuffer(row[k], t) for k, t in (("terms", _TERMS), ("holders", _NUMBERS), ("docs", _NUMBERS), ("times", _NUMBERS), ("lengths", _NUMBERS)))
        self.n = len(lengths)
        longer = 100 - 25 + 25 * lengths.astype(np.int64) * n_docs // max(n_terms, 1)
        ends = np.cumsum(holders, dtype=np.int64)
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.row: dict[int, int] = {}
        at = np.flatnonzero(np.isin(terms, wanted))
        long = at[holders[at].astype(np.int64) * LONG >= self.n]
        ranges = -(-self.n // RANGE)
        self.long = np.zeros((len(long), ranges * RANGE), np.int64)
        for i in at.tolist():
            span = slice(int(ends[i]) - int(holders[i]), int(ends[i]))
            doc, n = docs[span], times[span].astype(np.int64)
            adds = 1_000_000_000 * n // (1000 * n + 12 * longer[doc])
            if holders[i] * LONG >= self.n:
                self.row[int(terms[i])] = len(self.row)
                self.long[len(self.row) - 1, doc] = adds
            else:
                self.short[int(terms[i])] = doc, adds
        self.most = self.long.reshape(len(long), ranges, RANGE).max(axis=2)

    def search(self, terms: list[int], weights: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents with a score of at least ``least``."""
        sums = np.zeros(self.long.shape[1], np.int64)
        for term, weight in zip(terms, weights):
            if term in self.short:
                doc, adds = self.short[term]
                sums[doc] += weight * adds
        here = [(self.row[term], weight) for term, weight in zip(terms, weights) if term in self.row]
        rows, weight = np.array(here, np.int64).reshape(-1, 2).T
        # Long lists only add to the sums, so the k-th highest sum is a score that k documents reach.
        least = max(least, int(np.partition(sums, len(sums) - k)[len(sums) - k])) if len(sums) >= k else least
        sums = sums.reshape(-1, RANGE)
        bound = sums.max(axis=1) + weight @ self.most[rows]
        left = np.flatnonzero(bound >= least)
        left = left[np.argsort(-bound[left], kind="stable")]
        docs, scores, step = np.empty(0, np.int64), np.empty(0, np.int64), 2
        while len(left):
            now, left = left[:step], left[step:]
            doc = (now[:, None] * RANGE + np.arange(RANGE)).ravel()
            score = sums[now].ravel() + weight @ self.long[np.ix_(rows, doc)]
            docs, scores = np.concatenate((docs, doc[score >= least])), np.concatenate((scores, score[score >= least]))
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
                docs, scores = docs[scores >= least], scores[scores >= least]
            left, step = left[bound[left] >= least], step * 2
        order = np.argsort(docs)
        docs, scores = docs[order], scores[order]
        first = best(scores, k)
        return docs[first], scores[first]


def _search(k: int, n_docs: int, n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thresholds = Thresholds(k, least=1)
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            block, wanted = row.column("block")[0].as_py(), row.column("wanted").flatten()
            query, item, term, weight = (wanted.field(x) for x in ("query", "item_id", "term", "weight"))
            order = np.argsort(query.to_numpy(), kind="stable")
            query, term, weight = (x.to_numpy()[order] for x in (query, term, weight))
            segment = _Segment({x: row.column(x)[0].as_py() for x in ("terms", "holders", "docs", "times", "lengths")}, term, n_docs, n_terms)
            first = np.flatnonzero(np.diff(query, prepend=-1))
            found = []
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(query)]):
                key = block, int(query[a])
                docs, scores = segment.search(term[a:b].tolist(), weight[a:b].tolist(), k, thresholds.of(key))
                thresholds.add(key, scores)
                found.append((np.full(len(docs), a), docs, scores))
            at, docs, scores = (np.concatenate(x) for x in zip(*found))
            columns = {
                "block": np.full(len(at), block), "query": query[at], "item_id": item.take(pa.array(order[at])),
                "doc_id": row.column("doc_ids").flatten().take(pa.array(docs)), "score": scores,
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of ``index`` for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, an integer
    that grows with the rarity of the shared terms, with how often the
    document repeats them and with its shortness.  Only scores above 0 count;
    equal scores rank by ``doc_id``, null first.  A query without known terms has no
    rows; rows of ``queries`` that share an id are answered one by one.
    """
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    item, doc = queries.schema["item_id"].dataType.simpleString(), index.schema["doc_ids"].dataType.elementType.simpleString()
    terms = written(queries.select("item_id", "text").mapInArrow(_query_terms, f"block long, query long, item_id {item}, term long, times long"), "query-terms")
    # Blocks of queries against blocks of documents: each query has to see the whole index.
    wanted = terms.groupBy("block").agg(F.collect_set("term").alias("wanted"))
    holders = index.select("terms", "holders").crossJoin(wanted).mapInArrow(_holders, "block long, term long, holders long")
    known = holders.groupBy("block", "term").agg(F.sum("holders").alias("holders"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("holders") + 1))) * F.col("times")
    weighted = terms.join(known, ["block", "term"]).select("block", F.struct("query", "item_id", "term", weight.alias("weight")).alias("one"))
    blocks = written(weighted.groupBy("block").agg(F.collect_list("one").alias("wanted")), "query-weights")
    found = index.crossJoin(blocks).mapInArrow(_search(k, n_docs, n_terms), f"block long, query long, item_id {item}, doc_id {doc}, score long")
    return leading(found, ["block", "query"], [F.desc("score"), F.asc("doc_id")], k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = write_index(read_documents(spark, tables), new_job_folder(spark, "word-index"))
    return search(index, spark.read.parquet(f"{tables}/benchmark.parquet"), k=20)
