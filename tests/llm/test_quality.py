import random
import re

import numpy as np

from tidemark.llm.quality import COUNTS, document_quality, judged

SCHEMA = "doc_id long, text string, lang string, source string, pool string, n_words string"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def middle(values):
    return np.sort(values, axis=0)[(len(values) - 1) // 2]


def distances(rows):
    """A plain model: how far each (id, text, language, source) lies from the blend of its source, language and all."""
    n, chars, symbols, lines, repeats = np.array([counted(r[1]) for r in rows], float).T
    x = np.stack([np.log(chars / n), *(np.log(1 + 100 * k / n) for k in (symbols, lines, repeats))], axis=1)
    languages, sources = np.array([r[2] for r in rows]), np.array([f"{r[2]} {r[3]}" for r in rows])
    for language in set(languages):
        x[languages == language, 0] -= middle(x[languages == language, 0])
    least = np.diag([0.08, 0.5, 0.5, 1.0]) ** 2

    def off(points, mean, spread):
        return np.sqrt(np.einsum("ij,jk,ik->i", points - mean, np.linalg.inv(2.11 * spread + least), points - mean))

    def estimate(points):
        mean, spread, before = middle(points), np.zeros((4, 4)), np.inf
        while True:
            far = off(points, mean, spread)
            half = points[far <= middle(far)]
            mean, spread = half.mean(axis=0), np.cov(half.T, bias=True)
            size = np.linalg.slogdet(2.11 * spread + least)[1]
            if size >= before - 0.01:
                return mean, spread
            before = size

    out = {}
    for source in set(sources):
        own, near = sources == source, languages == source.split()[0]
        a, b = own.sum() / (own.sum() + 30), near.sum() / (near.sum() + 30)
        mean, spread = (a * s + (1 - a) * (b * l + (1 - b) * e) for s, l, e in zip(estimate(x[own]), estimate(x[near]), estimate(x)))
        out |= zip([r[0] for r, mine in zip(rows, own) if mine], off(x[own], mean, spread))
    return out


def test_distances_equal_those_of_a_plain_model(spark):
    """Made-up prose of three languages and several sources, some of it with symbols or repeated lines."""
    rng = random.Random(11)
    rows = []
    for i in range(400):
        words = ["abcdefghijkl"[: rng.randrange(2, 12)] + rng.choice(["", "", "", "#"]) * rng.randrange(3) for _ in range(rng.randrange(25, 90))]
        text = " ".join(words) + "\nthe end" * rng.choice([0, 0, 1, 3])
        rows.append((i, text, rng.choice(["en", "en", "de", "fi"]), rng.choice(["web", "web", "web", "wiki", f"small{i % 9}"])))
    got = judged(spark.createDataFrame([(*r, "p", "n") for r in rows], SCHEMA)).collect()
    passed = {r.doc_id: r for r in got if not r.base_failed}
    wanted = distances([r for r in rows if r[0] in passed])
    assert all(abs(r.distance - wanted[i]) < 1e-6 and r.kept == (wanted[i] <= 18.467**0.5) for i, r in passed.items())


def test_outliers_of_a_source_go_and_clean_rows_stay(spark):
    """Made-up prose in which two fifths of one source are tables of symbols, beside odd rows."""
    rng = random.Random(3)
    prose = lambda n: " ".join("abcdefghij"[: rng.randrange(2, 9)] for _ in range(n)) + "."
    rows = [(i, prose(rng.randrange(25, 400)), "en", "web") for i in range(120)]
    rows += [(1000 + i, prose(100).replace(" ", " | "), "en", "web") for i in range(80)]
    rows += [(2000, None, "en", "web"), (2001, "", None, None), (2002, " \n".join("ab" * 9), "en", None), (2003, prose(60), None, None), (2004, "x y z w v u t s " * 9, "en", "web")]
    rows += [rows[0], (3000, prose(20_000), "en", "web")]
    got = judged(spark.createDataFrame([(*r, "p", "n") for r in rows], SCHEMA), ["pool"]).collect()
    assert sorted((r.doc_id, *(r[k] for k in COUNTS)) for r in got) == sorted((r[0], *counted(r[1])) for r in rows)
    assert {r.doc_id for r in got if r.kept} == {*range(120), 2003, 3000}
    assert {r.doc_id for r in got if r.base_failed and r.doc_id >= 2000} == {2000, 2001, 2002, 2004}
    assert judged(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_sources_are_judged_by_their_language_or_by_all(spark):
    """Made-up prose: a large English source, small ones beside it, and a small language with long words."""
    rng = random.Random(5)
    prose = lambda long: " ".join("abcdefghij"[: rng.randrange(2, 9)] * long for _ in range(100))
    rows = [(i, prose(1), "en", "web") for i in range(60)] + [(100 + i, prose(1), "en", f"small{i}") for i in range(3)]
    rows += [(200 + i, prose(3), "fi", "web") for i in range(5)]
    rows += [(300, prose(1).replace(" ", " | "), "en", "small0"), (301, prose(3).replace(" ", " | "), "fi", "web")]
    for docs in (rows, rows[60:]):
        got = judged(spark.createDataFrame([(*r, "p", "n") for r in docs], SCHEMA)).collect()
        assert len(got) == len(docs) and all(r.distance is not None for r in got)
        assert {r.doc_id for r in got if not r.kept} == {300, 301}


def test_repeated_lines_alone_reject_a_text(spark):
    """Made-up prose; one text has the same short line after each of its own lines, another has it twice."""
    rng = random.Random(7)
    lines = lambda n: ["".join(rng.choices("abcdefghij", k=5)) + " abcde" * 5 + f" {i}" for i in range(n)]
    rows = [(i, "\n".join(lines(20)), "en", "web") for i in range(60)]
    rows += [(100, "\nmore here\n".join(lines(20)), "en", "web"), (101, "\n".join([*lines(9), "more here", *lines(9), "more here"]), "en", "web")]
    got = judged(spark.createDataFrame([(*r, "p", "n") for r in rows], SCHEMA)).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if not r.kept} == {100}


def test_given_documents_against_their_labels(spark, tables):
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    got = [r for r in document_quality(spark, tables).collect() if r.doc_id in quality and not r.base_failed]
    assert all(r.kept for r in got if quality[r.doc_id])
