import random
import re

import pytest

from tidemark.llm import ngram_join
from tidemark.llm.ngram_join import near_duplicate_groups, near_duplicates

SCHEMA = "doc_id long, text string, class string, n string"


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def brute_force(rows, words, percent):
    sets = [(d, shingles(t, words)) for d, t in rows]
    label = {d: d for d, _ in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and label[a] < label[b] and 100 * len(x & y) >= percent * len(x | y):
                    label[b], changed = label[a], True
    return {(d, len(s), label[d]) for d, s in sets}


def edited(rng, words, share):
    return [rng.choice("abcdefghij") + str(rng.randrange(999)) if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: families of copies edited so that many pairs lie near the threshold, and odd rows."""
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one", "Two words", "two  words", "a b c d", "Ünï cöde wörds here now", "ünï cöde wörds here now", "Ünï CÖDE"]
    passage = [f"p{i}" for i in range(30)]
    for size in (5, 12, 60, 200, 700):
        for _ in range(4):
            origin = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [" ".join(edited(rng, origin, rng.choice([0, 0.01, 0.03, 0.05]))) for _ in range(9)]
            texts.append(" ".join(passage + origin[: size // 2]))
    return list(enumerate(texts, 1))


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, rows, words, percent):
    docs = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA).repartition(3)
    got = near_duplicates(docs, words, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_force(rows, words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_small_sections_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr("tidemark.llm.ngram_join.SECTION_SETS", 2)
    monkeypatch.setattr("tidemark.llm.ngram_join.HOMES", 1)
    docs = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    got = near_duplicates(docs, 4, 85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_force(rows, 4, 85)


@pytest.mark.parametrize("texts", [100, 400])
def test_texts_that_quote_one_passage_do_not_meet(spark, texts, monkeypatch):
    """Made-up texts of which half is the same; the last two are near copies."""
    compared = []
    read = ngram_join._with_homes
    monkeypatch.setattr(ngram_join, "_with_homes", lambda classes: compared.append(classes.count()) or read(classes))
    rng = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, passage + "".join(f" w{rng.randrange(10**6)}" for _ in range(60)), "x", None) for i in range(texts)]
    rows.append((texts, rows[-1][1] + " end", "x", None))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in got if not r.kept} == {texts}
    assert compared == [2]


def test_a_row_given_many_times_is_compared_once(spark, monkeypatch):
    sets = []
    keep = ngram_join.written
    monkeypatch.setattr(ngram_join, "written", lambda df, label: sets.append(keep(df, label)) or sets[-1] if label == "sets" else keep(df, label))
    row = (3, "one two three four five six seven eight nine ten eleven", "x", None)
    got = near_duplicates(spark.createDataFrame([row] * 50 + [(4, row[1] + " twelve", "x", None)], SCHEMA)).collect()
    assert {r.component_id for r in got} == {3} and len(got) == 51
    assert sets[0].count() == 2


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (3, "the same row given twice over", "x", None)
    got = near_duplicates(spark.createDataFrame([row, row, (None, row[1], None, None)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, 3, False), (3, 3, True), (3, 3, True)]


def test_given_documents(spark, tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    got = near_duplicate_groups(spark, tables).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_force(docs, 4, 85)
