import random

import numpy as np

from tidemark.llm.language_id import UNDETERMINED, document_languages, identify_languages, learn_languages


def test_held_out_documents(spark, tables):
    rows = document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id").collect()
    held_out = [r for r in rows if r.held_out]
    assert 0.15 * len(rows) < len(held_out) < 0.35 * len(rows)
    assert np.mean([r.lang_pred == r.lang for r in held_out]) >= 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def made_up_language(seed):
    """Words of random letters, drawn from a small vocabulary of their own."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéüñж", k=rng.randrange(2, 8))) for _ in range(200)]
    return lambda n: " ".join(rng.choices(words, k=n))


def test_more_languages_than_bits_in_a_word(spark):
    speak = [made_up_language(seed) for seed in range(70)]
    docs = spark.createDataFrame([(i, speak[i % 70](300), f"l{i % 70}", "x") for i in range(700)], "doc_id long, text string, lang string, gram string")
    known = learn_languages(docs)
    assert sorted(known.languages) == sorted(f"l{k}" for k in range(70))
    asked = spark.createDataFrame([(i, speak[i % 70](20).upper() + "!") for i in range(700)], "doc_id long, text string")
    assert np.mean([r.lang_pred == f"l{r.doc_id % 70}" for r in identify_languages(asked, known).collect()]) >= 0.99


def test_odd_rows(spark):
    speak = made_up_language(1), made_up_language(2)
    docs = [(i, speak[i % 2](200 + 100 * (i % 2)), "ab"[i % 2]) for i in range(40)] + [(90, None, "c"), (91, "123", "d"), (92, speak[0](50), None)]
    known = learn_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert known.languages == ["b", "a"]
    asked = [(1, None), (2, ""), (3, "42 -- \x01 !"), (4, "語"), (5, speak[0](400_000)), (None, speak[1](9)), (5, speak[1](9)), (6, "é")]
    got = identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), known).collect()
    assert [r.doc_id for r in got] == [i for i, _ in asked]
    assert [r.lang_pred for r in got] == [UNDETERMINED] * 3 + ["b", "a", "b", "b", got[-1].lang_pred]
    assert [r.score for r in got[:4]] == [0.0] * 4


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    known = learn_languages(none)
    assert known.languages == [] and identify_languages(none, known).count() == 0
    assert [r.lang_pred for r in identify_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), known).collect()] == [UNDETERMINED]
