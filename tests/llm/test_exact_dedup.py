import hashlib
from collections import defaultdict

from tidemark.llm.exact_dedup import exact_copies, exact_copy_groups, without_exact_copies

SCHEMA = "doc_id long, text string, length string, digest string"


def test_odd_rows(spark):
    """Made-up rows: a repeated row, null ids and texts, equal lengths and prefixes with other endings."""
    start = "s" * 80
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, start + "x"), (6, start + "y"), (None, start + "y"), (None, "only"), (9, "b")]
    docs = spark.createDataFrame([(d, t, "l", None) for d, t in rows], SCHEMA).repartition(3)
    got = exact_copies(docs, ["length"]).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got if r.doc_id != 2) == [
        (0, 0, 1, True), (0, 6, 2, False), (1, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 2, True), (9, 9, 1, True),
    ]
    assert sorted(r.kept for r in got if r.doc_id == 2) == [False, True]
    assert all(r.length == "l" for r in got)
    assert exact_copies(docs.limit(0)).count() == 0


def test_given_documents(spark, tables):
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        groups[r.text or ""].append(r.doc_id)
    want = {(d, max(ids), len(ids), d == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for d in ids}
    assert {tuple(r) for r in exact_copy_groups(spark, tables).collect()} == want


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", "x", 7, 1.5), (2, "a", "y", 8, 2.5), (3, None, "z", 9, 3.5)], "doc_id long, text string, kept string, keep_id int, `a.b` double")
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, "a", "y", 8, 2.5), (3, None, "z", 9, 3.5)]
    groups = exact_copies(docs, ["kept", "a.b"]).collect()
    assert sorted((r.doc_id, r["a.b"], r.keep_id, r.kept) for r in groups) == [(1, 1.5, 2, False), (2, 2.5, 2, True), (3, 3.5, 3, True)]
