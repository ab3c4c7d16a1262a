import math
import random
import re
from collections import Counter

from tidemark.llm.lexical_search import ranked_documents, search, write_index
from tidemark.plans.workspace import new_job_folder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, k):
    """Every score of every document, in plain Python."""
    held = [(doc, terms(text)) for doc, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(sum(t.values()) for _, t in held)
    holders = Counter(word for _, t in held for word in t)
    for item, text in items:
        found = []
        for doc, t in held:
            longer = 75 + 25 * sum(t.values()) * n_docs // n_terms if n_terms else 0
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[word] + 1))) * (10**9 * t[word] // (1000 * t[word] + 12 * longer))
                for word, times in terms(text).items() if word in t
            )
            if score > 0:
                found.append((-score, doc is not None, doc or 0, doc))
        yield from ((item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(found)[:k], 1))


def answers(spark, docs, items, k):
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string")
    index = write_index(docs, new_job_folder(spark, "index"))
    return sorted(map(tuple, search(index, spark.createDataFrame(items, "item_id long, text string"), k).collect()), key=repr)


def test_given_items(spark, tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    assert sorted(map(tuple, ranked_documents(spark, tables).collect())) == sorted(ranked(docs, items, 20))


def test_copies_ties_and_odd_rows(spark):
    """Made-up words: a third of all rows are copies, some words are in nearly every row, and ids are null or repeat."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Ñandú", "naïve", "x2"]
    prose = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), len(words) - 1)] for _ in range(n))
    docs = [(i, prose(rng.randrange(1, 60)) + ", THE.") for i in rng.sample(range(5000), 1500)]
    docs += [(9000 + i, "w1 w2 w200 the the") for i in range(700)]
    docs += [(None, "w7 w8"), (None, "w7 w8"), (3, None), (4, ""), (5, "--- !"), (6, "w9 " * 40_000), (6, "w9")]
    items = [(1, "the W1 w2"), (2, "w200 w200 w5"), (3, None), (4, "unknown"), (5, "w7-w8 ñandú Ñandú"), (5, "w9"), (None, "x2 naïve"), (7, " ".join(words))]
    assert answers(spark, docs, items, 20) == sorted(ranked(docs, items, 20), key=repr)


def test_empty_tables(spark):
    assert answers(spark, [], [(1, "a")], 3) == []
    assert answers(spark, [(1, "a")], [], 3) == []
    assert answers(spark, [(1, None)], [(1, "a")], 3) == []
