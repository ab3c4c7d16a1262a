import random

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tidemark.llm.encoding import tokenizer_file


def test_only_clean_and_single_documents_are_packed(spark, tmp_path):
    """Made-up prose with copies, edited copies, a repeated row, tables of symbols and empty texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9)))
    prose = [" ".join(word() for _ in range(150)) for _ in range(60)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(prose)]
    rows += [(100 + i, t, "en", "web", 1) for i, t in enumerate(prose[:9])] + [rows[20]]
    rows += [(200 + i, t + " edited", None, None, None) for i, t in enumerate(prose[10:15])]
    rows += [(300 + i, " | ".join(word() for _ in range(80)), "en", "web", 1) for i in range(9)] + [(400, None, "en", "web", 0), (None, "", "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    left = docs
    for _, stage in STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    # The copy with the largest id stays, and of edited copies the one with the smallest.
    want = {**dict(enumerate(prose)), **{100 + i: t for i, t in enumerate(prose[:9])}}
    want = {i: t for i, t in want.items() if i >= 9}
    assert sorted(r.doc_id for r in left.collect()) == sorted(want)

    ids = {}
    for r in sorted(run(spark, str(tmp_path)).collect(), key=lambda r: r.start):
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert {d: tokenizer.decode(np.frombuffer(x, "<u4")[:-1].tolist()) for d, x in ids.items()} == want
