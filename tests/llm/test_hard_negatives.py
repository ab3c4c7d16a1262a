import math
import random

from tidemark.llm.hard_negatives import embedding_negatives, hard_negatives


def mined(rows, is_anchor):
    """All scores of all rows, in plain Python."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows)
        for positive, p, _ in [x for x in scored if x[2] == label and x[1] != anchor][:5]:
            inside = [(n, i) for n, i, other in scored if other != label and 80 * -positive <= 100 * -n <= 100 * -positive]
            yield from ((anchor, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(inside[:5], 1))


def test_given_vectors(spark, tables):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    rows = [(i, v, (label + 1) % 10 if label is not None and i % 7 == 0 else label) for i, v, label in rows]
    assert sorted(map(tuple, embedding_negatives(spark, tables).collect())) == sorted(mined(rows, lambda i: i % 100 == 0))


def test_copies_ties_and_odd_rows(spark):
    """Made-up vectors: a third are equal, some are null, short, empty, huge or not finite, and ids and labels may be null."""
    rng = random.Random(8)
    near = lambda: [rng.choice([0.1, 0.2, -0.1, 0.5]) for _ in range(12)]
    rows = [(i, near(), rng.choice("abc")) for i in rng.sample(range(3000), 900)]
    rows += [(3000 + i, [0.2] * 12, "ab"[i % 2]) for i in range(400)]
    rows += [(None, near(), "a"), (5000, None, "a"), (5010, near(), None), (5020, [0.1, None], "a"), (5030, [0.1, float("nan")], "a"), (5040, [float("inf")], "b")]
    rows += [(5050, [0.5] * 3, "a"), (5060, [], "a"), (5070, [1e6] * 12, "c"), (5080, [-0.3] * 12, "b"), (5090, near(), "alone"), (5091, [0.2] * 12, "a"), (5091, [0.2] * 12, "a")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label string, block string").repartition(5)
    got = hard_negatives(table, table.where("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(mined(rows, lambda i: i % 10 == 0))


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, [0.5], 1), (2, [0.5], 1), (3, [0.5], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table.limit(0), table).count() == hard_negatives(table, table.limit(0)).count() == 0
    assert hard_negatives(table, table).count() == 2
