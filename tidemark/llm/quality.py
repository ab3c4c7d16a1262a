"""Quality rules: plain limits, then outliers among a source's documents by robust distances.

The statistics of clean documents of one language and source lie close together.
Their centre and spread are estimated from the half that lies closest together
(minimum covariance determinant), so that junk cannot shift them, however much
of it a source has.  Documents far from the centre are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import read_documents, written
from tidemark.llm.words import Texts, slices, windows

SYMBOLS = b"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(hashes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which hashes occur twice or more within their text; ``own`` ascends."""
    order = np.lexsort((hashes, own))
    h, o = hashes[order], own[order]
    same = (h[1:] == h[:-1]) & (o[1:] == o[:-1])
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def text_counts(column: pa.Array) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a column."""
    texts = Texts(column)
    n = len(texts)
    begin, end = texts.words()
    first = texts.owners(begin)
    inside = np.zeros(len(texts.raw) + 1, np.int64)
    inside[begin] += 1
    inside[end] -= 1
    in_word = np.cumsum(inside[:-1]).astype(bool)
    starts_char = (texts.raw & 0xC0) != 0x80

    words = np.diff(first)
    runs = windows(texts.hashes(begin, end), WINDOW)
    own = np.repeat(np.arange(n), words)
    whole = own[: len(runs)] == own[WINDOW - 1 :][: len(runs)]
    at = np.flatnonzero(whole)
    at = at[_repeated(runs[at], own[at])]
    covered = np.zeros(len(begin) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    repeated_words = np.bincount(own[np.cumsum(covered[:-1]) > 0], minlength=n)

    line, stop = texts.lines()
    with_word = np.searchsorted(begin, stop) > np.searchsorted(begin, line)
    line, stop = line[with_word], stop[with_word]
    of = np.searchsorted(texts.starts, line, side="right") - 1
    hashes = texts.hashes(line, stop)
    order = np.lexsort((hashes, of))
    again = (hashes[order][1:] == hashes[order][:-1]) & (of[order][1:] == of[order][:-1])
    dup_lines = np.bincount(of[order][1:][again], minlength=n)
    return [words, texts.count(in_word & starts_char), texts.count(_IS_SYMBOL[texts.raw]), dup_lines, repeated_words]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rest = [part.column(k) for k in part.schema.names if k != "text"]
            counts = [pa.array(x, pa.int64()) for x in text_counts(part.column("text"))]
            yield pa.RecordBatch.from_arrays(rest + counts, [k for k in part.schema.names if k != "text"] + COUNTS)


def with_counts(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by the counts named in ``COUNTS``."""
    rest = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + [f"{k} long" for k in COUNTS])
    return rows.mapInArrow(_count, schema)


# Statistics of a text, each with the least spread that counts as usual: a rate of a few in a hundred is no fault.
# One repeated line can be a quarter of a short clean text, so repeats alone are judged by MAX_REPEAT_PERCENT.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("ln(1 + 100 * n_symbols / n_words)", 0.5),
    "dup_lines": ("ln(1 + 100 * n_dup_lines / n_words)", 0.5),
    "repeats": ("ln(1 + 100 * n_repeat_words / n_words)", 1.0),
}
PAIRS = list(combinations_with_replacement(STATISTICS, 2))
# One in a thousand clean documents lies further off, by the chi-square distribution for four statistics.
MAX_DISTANCE = 18.467**0.5
# What is usual in a language counts as much as so many documents of the source itself; likewise all documents beside a language.
PRIOR_DOCUMENTS = 30
# An estimate has settled when a refinement lowers the logarithm of its covariance's determinant by less.
SETTLED = 0.01
# Ratio of the covariance of four normal variables to that of the half nearest to their centre.
HALF_TO_WHOLE = 2.11

MEANS = [f"mean_{k}" for k in STATISTICS]
COVARIANCES = [f"{a}_{b}" for a, b in PAIRS]
WEIGHTS = [f"weight_{k}" for k in COVARIANCES]


def _weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the weights of squared distances, and ``size``, the logarithm of the determinant of the covariances."""
    least = np.diag([floor**2 for _, floor in STATISTICS.values()])
    places = list(combinations_with_replacement(range(len(STATISTICS)), 2))
    for batch in batches:
        matrix = np.zeros((batch.num_rows, len(STATISTICS), len(STATISTICS)))
        for (i, j), k in zip(places, COVARIANCES):
            matrix[:, i, j] = matrix[:, j, i] = batch.column(k).to_numpy(zero_copy_only=False)
        matrix = HALF_TO_WHOLE * matrix + least
        weights = np.linalg.inv(matrix)
        new = [pa.array(weights[:, i, j] * (1 if i == j else 2)) for i, j in places] + [pa.array(np.linalg.slogdet(matrix)[1])]
        yield pa.RecordBatch.from_arrays(batch.columns + new, batch.schema.names + WEIGHTS + ["size"])


def _with_weights(estimates: DataFrame) -> DataFrame:
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in estimates.schema.fields] + [f"{k} double" for k in [*WEIGHTS, "size"]])
    return estimates.mapInArrow(_weighted, schema)


def _with_distance(rows: DataFrame, estimates: DataFrame, key: str) -> DataFrame:
    off = {k: F.col(k) - F.col(f"mean_{k}") for k in STATISTICS}
    squared = sum((F.col(w) * off[a] * off[b] for w, (a, b) in zip(WEIGHTS, PAIRS)), F.lit(0.0))
    return rows.join(estimates.select(key, *MEANS, *WEIGHTS), key).select(*rows.columns, F.sqrt(F.greatest(squared, F.lit(0.0))).alias("distance"))


def _robust_estimates(pooled: DataFrame) -> DataFrame:
    """Centre and covariances of the half of each ``pool`` that lies closest together.

    Each step takes the half nearest to the estimate before.  Its covariances
    shrink with every step; a pool whose estimate has settled leaves.  Estimates
    are written so that their size is known and a join with them need not gather
    each pool in one task.
    """
    middle = pooled.groupBy("pool").agg(*(F.percentile_approx(k, 0.5).alias(m) for k, m in zip(STATISTICS, MEANS)))
    middle = _with_weights(middle.select("*", *(F.lit(0.0).alias(k) for k in COVARIANCES))).withColumn("size", F.lit(float("inf")))
    estimates = written(middle, "estimates")
    settled = None
    while True:
        near = _with_distance(pooled, estimates, "pool")
        half = written(near.groupBy("pool").agg(F.percentile_approx("distance", 0.5).alias("half")), "halves")
        means = [F.avg(k).alias(m) for k, m in zip(STATISTICS, MEANS)]
        spreads = [F.covar_pop(a, b).alias(k) for k, (a, b) in zip(COVARIANCES, PAIRS)]
        refined = _with_weights(near.join(half, "pool").where("distance <= half").groupBy("pool").agg(*means, *spreads))
        refined = written(refined.join(estimates.select("pool", F.col("size").alias("before")), "pool"), "estimates")
        moving = F.col("size") < F.col("before") - SETTLED
        done = refined.where(~moving).select("pool", *MEANS, *COVARIANCES)
        settled = done if settled is None else settled.union(done)
        estimates = refined.where(moving).drop("before")
        if estimates.isEmpty():
            return written(settled, "settled")


# Names of pools: an origin is a JSON object, a language a JSON array, and this all documents.
EVERYTHING = "[]"


def _blended(origins: DataFrame, estimates: DataFrame) -> DataFrame:
    """What is usual for each ``origin``: its own estimate, its language's and that of all documents, weighted by their documents.

    ``origins`` has ``origin``, ``language`` and the numbers ``of_origin`` and ``of_language``.
    """
    columns = [*MEANS, *COVARIANCES]
    levels = {"own": F.col("origin"), "near": F.col("language"), "all": F.lit(EVERYTHING)}
    found = origins
    for name, pool in levels.items():
        of_level = estimates.select(F.col("pool").alias(f"{name}_pool"), F.struct(*columns).alias(name))
        found = found.join(of_level, pool == F.col(f"{name}_pool"))
    own, near = (F.col(n) / (F.col(n) + PRIOR_DOCUMENTS) for n in ("of_origin", "of_language"))
    return found.select("origin", *((own * F.col(f"own.{k}") + (1 - own) * (near * F.col(f"near.{k}") + (1 - near) * F.col(f"all.{k}"))).alias(k) for k in columns))


def judged(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Judge each row of ``docs`` by its text and by the other texts of its language and source.

    The fewer those are, the more the whole language and all of ``docs`` say what is usual.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``.  Returns one
    row per row: ``doc_id``, the columns named in ``carry``, the counts named in
    ``COUNTS``, ``base_failed`` (too few words, or too many in repeated
    passages), ``distance`` from what is usual (null if ``base_failed``), and
    ``kept``.  A null or empty text fails.  A null language or source is one
    like any other.
    """
    carry = [c for c in carry or [] if c not in ("doc_id", "text")]
    rows = docs.select(F.struct("doc_id", *carry).alias("row"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = written(with_counts(rows).withColumn("base_failed", failed), "counts")

    origin = [F.to_json(F.struct("lang", "source")).alias("origin"), F.to_json(F.array("lang")).alias("language")]
    passed = written(rows.where("not base_failed").select("*", *origin, *(F.expr(x).alias(k) for k, (x, _) in STATISTICS.items())), "statistics")
    languages = passed.groupBy("language").agg(F.count("*").alias("of_language"), F.percentile_approx("word_length", 0.5).alias("usual"))
    origins = written(passed.groupBy("origin", "language").agg(F.count("*").alias("of_origin")).join(languages, "language"), "origins")
    # Languages differ in the length of their words, so it is taken from what is usual in each.
    placed = passed.join(origins.select("origin", "usual"), "origin").withColumn("word_length", F.col("word_length") - F.col("usual"))
    pooled = placed.select(F.explode(F.array("origin", "language", F.lit(EVERYTHING))).alias("pool"), *STATISTICS)
    estimates = written(_with_weights(_blended(origins, _robust_estimates(pooled))), "estimates")

    columns = ["row.*", *COUNTS, "base_failed"]
    measured = _with_distance(placed, estimates, "origin").select(*columns, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept"))
    return measured.union(rows.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for each document."""
    return judged(read_documents(spark, tables)).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
