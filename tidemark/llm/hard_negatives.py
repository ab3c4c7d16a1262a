"""Hard negatives: rows of another label that are nearly as similar to an anchor as its own kind.

Vectors are kept in vertical blocks, one run of numbers per dimension.  For
each anchor, the dimensions are read in the order of the anchor's largest
components.  The least and most that the unread ones can still add, known from
each block's extremes, rule out more and more rows, until the few that are left have exact scores.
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
from tidemark.llm.staging import written

# Components of one block of rows, and anchors that meet it at once.
BLOCK_VALUES = 1 << 20
ANCHORS_AT_ONCE = 500
# Dimensions read between two looks at the bounds.
STEP = 8

_LEAST = -(1 << 62)
_WIDTHS = ("<i2", "<i4", "<i8")


def _whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, a row per vector; shorter vectors end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _vertical(scale: int, rows: int | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = block_numbers()
        for batch in batches:
            longest = pc.max(pc.list_value_length(batch.column("vector"))).as_py() or 1
            step = rows or max(1, BLOCK_VALUES // longest)
            for part in (batch.slice(k, step) for k in range(0, batch.num_rows, step)):
                # In the order of ids, which also ranks equal scores.
                part = part.take(pc.sort_indices(part.column("vec_id")))
                values = _whole_numbers(part.column("vector"), scale).T
                kind = next(t for t in _WIDTHS if t == _WIDTHS[-1] or np.array_equal(values.astype(t), values))
                one = pa.array([0, part.num_rows], pa.int32())
                columns = {
                    "block": pa.array([next(numbers)], pa.int64()), "ids": pa.ListArray.from_arrays(one, part.column("vec_id")),
                    "labels": binary([part.column("label").to_numpy().tobytes()]), "kind": pa.array([kind]), "vectors": binary([values.astype(kind).tobytes()]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


class _Block:
    """The rows of one block, a line of ``values`` per dimension."""

    def __init__(self, row: pa.RecordBatch, prefix: str = ""):
        self.ids = row.column(prefix + "ids").flatten()
        self.labels = np.frombuffer(row.column(prefix + "labels")[0].as_py(), np.int64)
        data = row.column(prefix + "vectors")[0].as_py()
        self.values = np.frombuffer(data, row.column(prefix + "kind")[0].as_py()).reshape(-1, len(self.ids)).astype(np.int64)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def within(self, anchor: np.ndarray, rows: np.ndarray, least: int, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows``, and their scores, whose inner product with ``anchor`` is from ``least`` to ``most``."""
        anchor = anchor[: len(self.values)]
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights, ends = anchor[order], (self.low[order] * anchor[order], self.high[order] * anchor[order])
        # What the dimensions from each place on can add at least and at most.
        fewest, largest = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (np.minimum(*ends), np.maximum(*ends)))
        scores = np.zeros(len(rows), np.int64)
        for k in range(0, len(order), STEP):
            dims = order[k : k + STEP]
            scores = scores + weights[k : k + STEP] @ (self.values[dims] if len(rows) == len(self.ids) else self.values[np.ix_(dims, rows)])
            rest = min(k + STEP, len(order))
            left = scores + largest[rest] >= least
            if most is not None:
                left &= scores + fewest[rest] <= most
            if not left.all():
                rows, scores = rows[left], scores[left]
            if not len(rows):
                break
        return rows, scores


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Block, int, _Block]]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        yield row, _Block(row), row.column("anchor_block")[0].as_py(), _Block(row, "anchor_")


def _positives(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thresholds = Thresholds(k, _LEAST)
        for _, block, name, anchors in _meetings(batches):
            found = [(np.empty(0, np.int64),) * 3]
            ids, own = block.ids.to_numpy(), anchors.ids.to_numpy()
            for i, label in enumerate(anchors.labels):
                rows = np.flatnonzero((block.labels == label) & (ids != own[i]))
                rows, scores = block.within(anchors.values[:, i], rows, thresholds.of((name, i)))
                first = best(scores, k)
                thresholds.add((name, i), scores[first])
                found.append((np.full(len(first), i), rows[first], scores[first]))
            anchor, rows, scores = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_pydict({"anchor_block": np.full(len(anchor), name), "anchor": anchor, "anchor_id": anchors.ids.take(pa.array(anchor)), "id": block.ids.take(pa.array(rows)), "score": scores})

    return run


def _negatives(k: int, low: int, high: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thresholds = Thresholds(k, _LEAST)
        for row, block, name, anchors in _meetings(batches):
            wanted = row.column("positives").flatten()
            anchor, nth, score = (wanted.field(x).to_numpy() for x in ("anchor", "rank", "score"))
            # The window of each positive in whole numbers: low * p <= 100 * n <= high * p.
            least, most = -(-low * score // 100), high * score // 100
            found = [(np.empty(0, np.int64),) * 3]
            order = np.argsort(anchor, kind="stable")
            for places in np.split(order, np.flatnonzero(np.diff(anchor[order])) + 1) if len(order) else []:
                i = int(anchor[places[0]])
                least[places] = [max(int(least[p]), thresholds.of((name, i, int(nth[p])))) for p in places]
                rows, scores = block.within(anchors.values[:, i], np.flatnonzero(block.labels != anchors.labels[i]), int(least[places].min()), int(most[places].max()))
                for p in places.tolist():
                    inside = np.flatnonzero((scores >= least[p]) & (scores <= most[p]))
                    first = inside[best(scores[inside], k)]
                    thresholds.add((name, i, int(nth[p])), scores[first])
                    found.append((np.full(len(first), p), rows[first], scores[first]))
            at, rows, scores = (np.concatenate(x) for x in zip(*found))
            columns = {
                "anchor_block": np.full(len(at), name), "anchor": anchor[at], "nth": nth[at], "anchor_id": anchors.ids.take(pa.array(anchor[at])),
                "positive_id": wanted.field("id").take(pa.array(at)), "positive_score": score[at], "negative_id": block.ids.take(pa.array(rows)), "negative_score": scores,
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """Other labels' rows that score from ``low`` to ``high`` percent of a positive's score, the highest first.

    ``vectors`` and ``anchors``: ``vec_id`` (a number), ``embedding`` and ``label``.  The
    score of a row is its inner product with the anchor, over components turned
    to ``floor(scale * x)``.  An anchor's positives are its first ``positives``
    rows of the same label, rows with the anchor's own id aside.  Equal scores rank by ``vec_id``.

    Rows with a null id, label, vector or component, or one that is not
    finite, take no part.  A shorter vector counts as ending in zeros.
    Repeated rows rank one by one, and repeated anchors are answered together with as many equal rows.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"block long, ids array<{kind}>, labels binary, kind string, vectors binary"
    rows = lambda df: df.where(usable).select("vec_id", F.xxhash64("label").alias("label"), F.col("embedding").alias("vector"))
    data = written(rows(vectors).mapInArrow(_vertical(scale), schema), "vector-blocks").drop("block")
    wanted = written(rows(anchors).mapInArrow(_vertical(scale, ANCHORS_AT_ONCE), schema), "anchor-blocks")
    wanted = wanted.toDF(*(f"anchor_{x}" for x in wanted.columns))
    # Blocks of anchors against blocks of rows: each anchor has to be held against the whole table.
    near = data.crossJoin(wanted).mapInArrow(_positives(positives), f"anchor_block long, anchor long, anchor_id {kind}, id {kind}, score long")
    near = leading(near, ["anchor_block", "anchor"], [F.desc("score"), F.asc("id")], positives)
    windows = near.groupBy("anchor_block").agg(F.collect_list(F.struct("anchor", F.col("rank").cast("long").alias("rank"), "id", "score")).alias("positives"))
    wanted = written(wanted.join(windows, "anchor_block"), "anchor-windows")
    schema = f"anchor_block long, anchor long, nth long, anchor_id {kind}, positive_id {kind}, positive_score long, negative_id {kind}, negative_score long"
    found = data.crossJoin(wanted).mapInArrow(_negatives(negatives, low, high), schema)
    found = leading(found, ["anchor_block", "anchor", "nth"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, after every seventh label has moved on by one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", moved)
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))
