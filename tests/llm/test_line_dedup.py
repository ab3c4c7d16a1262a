import hashlib
import re
from collections import Counter

from tidemark.llm.line_dedup import common_lines_dropped, drop_common_lines

SCHEMA = "doc_id long, text string, lines string, key string"


def expected(docs, least):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    split = [(d, (t or "").split("\n")) for d, t in docs]
    counts = Counter(k for _, lines in split for k in {key(x) for x in lines} if k)
    out = []
    for d, lines in split:
        kept = [x for x in lines if not key(x) or counts[key(x)] < least]
        out.append((d, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_odd_rows_against_counted_lines(spark):
    """Made-up rows: repeated and null ids, empty and null texts, white space of several kinds."""
    rows = [(1, "Menu\nfirst text\n\n"), (2, " menu\t\nsecond"), (2, " menu\t\nsecond"), (None, "MENU\r\nÉcole\n\n"), (4, None), (5, ""), (6, "école"), (7, " menu"), (8, "x\nx\nx")]
    docs = spark.createDataFrame([(d, t, None, "k") for d, t in rows], SCHEMA)
    got = sorted((tuple(r) for r in drop_common_lines(docs, 3).collect()), key=str)
    assert got == expected(rows, 3)
    assert drop_common_lines(docs.limit(0), 3).count() == 0


def test_given_documents(spark, tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    got = sorted((tuple(r) for r in common_lines_dropped(spark, tables).collect()), key=str)
    assert got == sorted(((d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in expected(docs, 10)), key=str)
