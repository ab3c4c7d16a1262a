from collections import Counter, defaultdict
from zlib import crc32

from tidemark.llm.sharding import balanced_shards, document_shards


def check_even(rows, shards):
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) <= set(range(shards)) and max(sizes.values()) - (min(sizes.values()) if len(sizes) == shards else 0) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_groups_stay_together(spark):
    """Made-up links: half of all rows in one group, many pairs, null links, a clashing column name."""
    links = ["hot"] * 300 + [f"pair{i // 2}" for i in range(160)] + [None] * 4 + [f"alone{i}" for i in range(137)]
    rows = balanced_shards(spark.createDataFrame([(i, k, "x", "y", 7) for i, k in enumerate(links)], "doc_id long, link string, unit string, place string, shard int"), 6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(links)))
    check_even(rows, 6)
    shards = defaultdict(set)
    for r in rows:
        shards[r.link].add(r.shard)
    together = sum(len(s) == 1 for k, s in shards.items() if (k or "").startswith("pair"))
    assert together == 80
    assert {(r.unit, r.place) for r in rows} == {("x", "y")}


def test_pairs_meet_where_every_row_has_a_link(spark):
    rows = balanced_shards(spark.createDataFrame([(i, f"pair{i // 2}") for i in range(2400)], "doc_id long, link string"), 24).collect()
    check_even(rows, 24)
    shards = defaultdict(set)
    for r in rows:
        shards[r.link].add(r.shard)
    assert sum(len(s) == 1 for s in shards.values()) >= 1200 - 23


def test_groups_without_loose_rows_meet_too(spark):
    """Made-up links: groups of five fill all shards, so that rows can only be exchanged among each other."""
    rows = balanced_shards(spark.createDataFrame([(i, f"five{i // 5}") for i in range(20_000)], "doc_id long, link string"), 24).collect()
    check_even(rows, 24)
    shards = defaultdict(set)
    for r in rows:
        shards[r.link].add(r.shard)
    assert sum(len(s) == 1 for s in shards.values()) >= 4000 - 23


def test_empty_table(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, link string"), 6).count() == 0


def test_given_documents(spark, tables):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = document_shards(spark, tables).collect()
    check_even(rows, 24)
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(d, len(t.encode()) + 8, crc32(t.encode())) for d, t in texts.items()}
