"""Sources and sinks: CSV snapshots, change-set round trips, state versions, legacy exchange."""

import os

import pytest

from frames import rows
from tidemark.plans import capture, export_legacy_state, import_legacy_state, read_legacy_state
from tidemark.sources import read_changes, read_snapshot, read_state, write_changes, write_state
from tidemark.spec import ChangeSpec, RoleError

SPEC = ChangeSpec.of(["k", "a", "b", "note"], keys=["k"], ignored=["note"])


def write_text(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_header_files_are_read_by_name(spark, workdir):
    # Columns reordered and one undeclared column added; values keep zeros and signs.
    path = write_text(workdir, "s.csv", "b,k,extra,a,note\n$1,007,x,A ,n\n")
    df = read_snapshot(spark, path, SPEC)
    assert df.columns == ["k", "a", "b", "note"]
    assert df.collect()[0].asDict() == {"k": "007", "a": "A ", "b": "$1", "note": "n"}
    with pytest.raises(RoleError):
        read_snapshot(spark, write_text(workdir, "t.csv", "k,a\n1,2\n"), SPEC)


def test_headerless_files_are_read_by_position(spark, workdir):
    path = write_text(workdir, "h.csv", "1,x,y,n\n2,,z,\n")
    got = rows(read_snapshot(spark, path, SPEC, header=False))
    assert got == [("1", "x", "y", "n"), ("2", None, "z", None)]


def test_change_sets_round_trip_as_csv(spark, workdir):
    # Invented rows with padding, quotes, commas and a line break.
    data = [("insert", " 1", 'say "hi"', "a,b", None), ("update", "2 ", "two\nlines", "", "n"), ("delete", "3", "x", "y", "z")]
    df = spark.createDataFrame(data, "change_type string, k string, a string, b string, note string")
    for header in (True, False):
        path = os.path.join(workdir, f"changes-{header}")
        write_changes(df, path, "csv", header=header)
        back = read_changes(spark, path, df.drop("change_type").schema, "csv", header=header)
        got = [tuple(None if v == "" else v for v in r) for r in rows(back)]
        want = [tuple(None if v == "" else v for v in r) for r in rows(df)]
        assert got == want
    empty = df.where("false")
    write_changes(empty, os.path.join(workdir, "none"), "csv")
    assert read_changes(spark, os.path.join(workdir, "none"), df.drop("change_type").schema).count() == 0


def test_state_versions(spark, workdir):
    schema = "k string, a string, b string, note string"
    df = spark.createDataFrame([("1", "", None, "n")], schema)
    path = os.path.join(workdir, "state", "run=1")
    write_state(df, path)
    write_state(df, path)
    assert read_state(spark, path, df.schema).collect() == df.collect()
    assert read_state(spark, os.path.join(workdir, "missing"), df.schema).count() == 0


def test_open_state_checks_the_stored_schema(spark, workdir):
    from tidemark.sources import MissingStateError, open_state

    path = os.path.join(workdir, "typed", "run=1")
    spark.createDataFrame([("1", 5)], "k string, a int").write.parquet(path)
    assert open_state(spark, path, spark.createDataFrame([], "k string, a int").schema).count() == 1
    with pytest.raises(ValueError):
        open_state(spark, path, spark.createDataFrame([], "k string, a string").schema)
    with pytest.raises(MissingStateError):
        open_state(spark, os.path.join(workdir, "typed", "run=2"), spark.createDataFrame([], "k string").schema)


def test_legacy_state_exchange_continues_a_chain(spark, workdir):
    day1 = spark.createDataFrame([("1", "x", "y", "n"), ("2", None, "y", "m")], "k string, a string, b string, note string")
    first = capture(day1, SPEC, os.path.join(workdir, "ours"), 1)
    legacy = os.path.join(workdir, "legacy")
    export_legacy_state(first.state(spark), SPEC, legacy)
    stored = spark.read.parquet(legacy)
    assert stored.columns == ["PCPk", "PCPa", "PCPb", "PCPnote", "currentkeyhash", "currentnonkeyhash"]
    back = read_legacy_state(spark, legacy, SPEC)
    assert rows(back.drop("keyhash", "nonkeyhash")) == rows(day1)
    for mode in ("exact", "digest"):
        root = os.path.join(workdir, f"continued-{mode}")
        import_legacy_state(spark, legacy, SPEC, root, 1, compare=mode)
        day2 = spark.createDataFrame([("1", "x", "z", "n")], "k string, a string, b string, note string")
        r = capture(day2, SPEC, root, 2, 1, compare=mode)
        assert {t: r.counts[t] for t in ("insert", "update", "delete")} == {"insert": 0, "update": 1, "delete": 1}
