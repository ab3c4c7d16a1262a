import hashlib

from pyspark.sql import functions as F

from tidemark.functions.digest import add_fingerprints, digest, joined_text, strip_fingerprints
from tidemark.functions.naming import from_state_layout, to_state_layout
from tidemark.spec import ChangeSpec


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_digest_vectors(spark):
    df = spark.createDataFrame([("ab", None, "7", "é")], "a string, b string, c string, d string")
    got = df.select(
        digest([]).alias("none"),
        digest(["b"]).alias("null"),
        digest(["d"]).alias("accent"),
        digest(["a", "b", "c"]).alias("mixed"),
        joined_text(["a", "b", "c"]).alias("text"),
    ).first()
    assert got["none"] == md5("") == "d41d8cd98f00b204e9800998ecf8427e"
    assert got["null"] == md5("null")
    assert got["accent"] == md5("é")
    assert got["mixed"] == md5("abnull7")
    assert got["text"] == "abnull7"


def test_joined_text_collisions(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "x"), ("null", "x")], "p string, q string")
    texts = [r[0] for r in df.select(digest(["p", "q"])).collect()]
    assert texts[0] == texts[1]
    assert texts[2] == texts[3]


def test_fingerprints_keep_all_columns(spark):
    spec = ChangeSpec.of(["k", "a", "note"], keys=["k"], ignored=["note"])
    df = spark.createDataFrame([("1", "x", "n"), ("1", "x", "n")], "k string, a string, note string")
    fp = add_fingerprints(df, spec)
    assert fp.columns == ["k", "a", "note", "keyhash", "nonkeyhash"]
    first = fp.first()
    assert first["keyhash"] == md5("1") and first["nonkeyhash"] == md5("x")
    assert fp.count() == 2
    assert strip_fingerprints(fp).collect() == df.collect()
    assert fp.select(F.length("keyhash")).first()[0] == 32


def test_stored_names_of_columns_with_dots(spark):
    spec = ChangeSpec.of(["a.b", "c d"], keys=["a.b"])
    df = add_fingerprints(spark.createDataFrame([("1", "x")], "`a.b` string, `c d` string"), spec)
    stored = to_state_layout(df, spec)
    assert stored.columns == ["PCPa.b", "PCPc_d", "currentkeyhash", "currentnonkeyhash"]
    back = from_state_layout(stored, spec)
    assert back.columns == ["a.b", "c d", "keyhash", "nonkeyhash"] and back.collect() == df.select(*[f"`{c}`" for c in back.columns]).collect()
