"""Capture runs on small hand-made catalogues, in the shape of a book trade's daily extract."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from frames import rows
from tidemark.operators import DuplicateKeyError, align, changes, next_state
from tidemark.plans import MissingStateError, TruncatedSnapshotError, capture
from tidemark.sources import read_snapshot
from tidemark.spec import ChangeSpec, RoleError

COLUMNS = ["ISBN-10", "Title", "Author", "Publisher", "Price", "Qty in Stock"]
BOOKS = ChangeSpec.of(COLUMNS, keys=["ISBN-10"], ignored=["Title", "Author"])

# Made-up prices of one shelf on four days.  Key K-1X is typed in lower case on one day, K-2 is away on
# one day, K-3 loses its price, K-4 gets a new title only and then goes for good.
SHELF = {
    1: [("K-1X", "Knots", "R. Pell", "Pell & Co, Ltd", "$3", "1"), ("K-2", "Looms", None, "Pell & Co, Ltd", "$4", "2"), ("K-3", 'The "M" book', "S. Orr", "Orr", "$5", None), ("K-4", "Nets", "S. Orr", "Orr", "$6", "4")],
    2: [("K-1x", "Knots", "R. Pell", "Pell & Co, Ltd", "$3", "1"), ("K-3", 'The "M" book', "S. Orr", "Orr", None, None), ("K-4", "Nets, revised", "S. Orr", "Orr", "$6", "4")],
    3: [("K-1X", "Knots", "R. Pell", "Pell & Co, Ltd", "$3", "1"), ("K-2", "Looms", None, "Pell & Co, Ltd", "$4", "2"), ("K-3", 'The "M" book', "S. Orr", "Orr", None, None)],
    4: [("K-1X", "Knots", "R. Pell", "Pell & Co, Ltd", "$3", "1"), ("K-2", "Looms", None, "Pell & Co, Ltd", "$4", "2"), ("K-3", 'The "M" book', "S. Orr", "Orr", None, None)],
}
EVENTS = {
    1: {("insert", "K-1X"), ("insert", "K-2"), ("insert", "K-3"), ("insert", "K-4")},
    2: {("insert", "K-1x"), ("delete", "K-1X"), ("delete", "K-2"), ("update", "K-3")},
    3: {("insert", "K-1X"), ("delete", "K-1x"), ("insert", "K-2"), ("delete", "K-4")},
    4: set(),
}


def write_csv(folder, name, data, header=True):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        if header:
            w.writerow(COLUMNS)
        w.writerows(data)
    return os.path.join(folder, name)


def frame(spark, data, columns=COLUMNS):
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in columns))


def test_a_shelf_over_four_days_from_csv(spark, workdir):
    root = os.path.join(workdir, "capture")
    for day, shelf in SHELF.items():
        snapshot = read_snapshot(spark, write_csv(workdir, f"shelf_{day}.csv", shelf), BOOKS, escape='"')
        run = capture(snapshot, BOOKS, root, day, day - 1 or None)
        changes = run.changes(spark).collect()
        assert {(r["change_type"], r["ISBN-10"]) for r in changes} == EVENTS[day] and len(changes) == len(EVENTS[day])
        emitted = {t: sum(kind == t for kind, _ in EVENTS[day]) for t in ("insert", "update", "delete")}
        assert run.counts == {**emitted, "unchanged": len(shelf) - emitted["insert"] - emitted["update"]}
        # A class without rows leaves no folder.
        folder = run.changes_path.replace("file:", "")
        folders = {n for n in os.listdir(folder) if n.startswith("change_type=")} if os.path.isdir(folder) else set()
        assert folders == {f"change_type={t}" for t, n in emitted.items() if n}
        if day == 2:
            assert run.state(spark).where("`ISBN-10` = 'K-4'").first()["Title"] == "Nets"
        if day == 3:
            # The row is deleted as it was stored, without the title it had in between.
            assert [r["Title"] for r in changes if r["ISBN-10"] == "K-4"] == ["Nets"]
    assert rows(run.state(spark)) == sorted(SHELF[4], key=repr)


def test_ignored_values_stay_old_until_update_or_delete(spark, workdir):
    spec = ChangeSpec.of(["k", "a", "b", "note"], keys=["k"], ignored=["note"])
    cols = ["k", "a", "b", "note"]
    capture(frame(spark, [("1", "x", "y", "old")], cols), spec, workdir, 1)
    r2 = capture(frame(spark, [("1", "x", "y", "new")], cols), spec, workdir, 2, 1)
    assert r2.counts["unchanged"] == 1 and r2.changes(spark).count() == 0
    assert r2.state(spark).first()["note"] == "old"
    r3 = capture(frame(spark, [("2", "x", "y", "n")], cols), spec, workdir, 3, 2)
    gone = [r for r in r3.changes(spark).collect() if r["change_type"] == "delete"]
    assert [(r["k"], r["note"]) for r in gone] == [("1", "old")]
    r4 = capture(frame(spark, [("2", "z", "y", "n2")], cols), spec, workdir, 4, 3)
    assert r4.counts["update"] == 1 and r4.state(spark).first()["note"] == "n2"


def test_exact_and_digest_modes_differ_only_where_text_joins(spark):
    spec = ChangeSpec.of(["k", "a", "b", "note"], keys=["k"], ignored=["note"])
    cols = ["k", "a", "b", "note"]
    old = frame(spark, [("1", "ab", "c", "n"), ("2", None, "y", "n"), ("3", None, "y", "n")], cols)
    new = frame(spark, [("1", "a", "bc", "n"), ("2", "null", "y", "n"), ("3", None, None, "n")], cols)
    exact = {r["k"]: r["change_type"] for r in align(old, new, spec).collect()}
    digest = {r["k"]: r["change_type"] for r in align(old, new, spec, "digest").collect()}
    assert exact == {"1": "update", "2": "update", "3": "update"}
    assert digest == {"1": "unchanged", "2": "unchanged", "3": "update"}


def test_composite_keys_with_nulls_match_null_safely(spark):
    spec = ChangeSpec.of(["w", "bin", "a"], keys=["w", "bin"])
    cols = ["w", "bin", "a"]
    old = frame(spark, [("W1", "23", "x"), ("W1", None, "x"), ("W12", "3", "x")], cols)
    new = frame(spark, [("W12", "3", "x"), ("W1", None, None), ("W1", "2", "x")], cols)
    got = {(r["w"], r["bin"]): r["change_type"] for r in align(old, new, spec).collect()}
    assert got == {("W1", "23"): "delete", ("W1", None): "update", ("W12", "3"): "unchanged", ("W1", "2"): "insert"}
    d = {r["keyhash"] for r in align(old, new, spec, "digest").where("change_type != 'insert'").select("old.keyhash").collect()}
    assert len(d) == 2


def test_duplicate_keys_fail_the_run_before_writing(spark, workdir):
    spec = ChangeSpec.of(["k", "a"], keys=["k"])
    pairs = align(frame(spark, [("1", "x"), ("1", "x")], ["k", "a"]), frame(spark, [("1", "y"), ("1", "x")], ["k", "a"]), spec)
    assert pairs.count() == 4
    repeated = frame(spark, [("1", "x"), ("1", "x"), ("2", "z")], ["k", "a"])
    assert capture(repeated, spec, workdir, 1).counts["insert"] == 2
    with pytest.raises(DuplicateKeyError):
        capture(frame(spark, [("1", "x"), ("1", "y")], ["k", "a"]), spec, workdir, 2, 1)
    assert not os.path.exists(os.path.join(workdir, "changes", "run=2"))
    assert not os.path.exists(os.path.join(workdir, "state", "run=2"))


def test_roles_are_checked(spark, workdir):
    with pytest.raises(RoleError):
        capture(frame(spark, [("1",)], ["a"]), ChangeSpec.of(["a"]), workdir, 1)
    spec = ChangeSpec.of(["k", "a", "b"], keys=["k"])
    capture(frame(spark, [("1", "x", "y")], ["k", "a", "b"]), spec, workdir, 1)
    narrower = ChangeSpec.of(["k", "a"], keys=["k"])
    with pytest.raises(RoleError):
        capture(frame(spark, [("1", "x")], ["k", "a"]), narrower, workdir, 2, 1)
    with pytest.raises(RoleError):
        clash = ChangeSpec.of(["k", "change_type"], keys=["k"])
        capture(frame(spark, [("1", "x")], ["k", "change_type"]), clash, workdir, 5)
    with pytest.raises(MissingStateError):
        capture(frame(spark, [("1", "x", "y")], ["k", "a", "b"]), spec, workdir, 3, 99)


def test_no_compared_columns_never_update(spark, workdir):
    spec = ChangeSpec.of(["k", "note"], keys=["k"], ignored=["note"])
    capture(frame(spark, [("1", "a")], ["k", "note"]), spec, workdir, 1)
    r = capture(frame(spark, [("1", "b")], ["k", "note"]), spec, workdir, 2, 1)
    assert r.counts == {"insert": 0, "update": 0, "delete": 0, "unchanged": 1}


def test_empty_snapshot_deletes_all_and_leaves_empty_state(spark, workdir):
    spec = ChangeSpec.of(["k", "a"], keys=["k"])
    capture(frame(spark, [("1", "x"), ("2", "y")], ["k", "a"]), spec, workdir, 1)
    r = capture(frame(spark, [], ["k", "a"]), spec, workdir, 2, 1)
    assert r.counts["delete"] == 2
    assert r.state(spark).count() == 0
    r3 = capture(frame(spark, [("3", "z")], ["k", "a"]), spec, workdir, 3, 2)
    assert r3.counts["insert"] == 1


def test_repeat_of_a_run_replaces_its_outputs(spark, workdir):
    spec = ChangeSpec.of(["k", "a"], keys=["k"])
    capture(frame(spark, [("1", "x"), ("2", "y")], ["k", "a"]), spec, workdir, 1)
    day2 = frame(spark, [("1", "z"), ("3", "y")], ["k", "a"])
    first = capture(day2, spec, workdir, 2, 1)
    again = capture(day2, spec, workdir, 2, 1)
    assert rows(first.changes(spark)) == rows(again.changes(spark))
    assert again.state(spark).count() == 2
    assert capture(frame(spark, [("1", "x"), ("2", "y")], ["k", "a"]), spec, workdir, 1).state(spark).count() == 2


def test_repeat_replaces_classes_under_dynamic_overwrite(spark, workdir):
    spec = ChangeSpec.of(["k", "a"], keys=["k"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        capture(frame(spark, [("1", "x")], ["k", "a"]), spec, workdir, 1)
        capture(frame(spark, [("2", "x")], ["k", "a"]), spec, workdir, 2, 1)
        again = capture(frame(spark, [("1", "y")], ["k", "a"]), spec, workdir, 2, 1)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert rows(again.changes(spark)) == [("update", "1", "y")]


def test_truncated_snapshot_is_refused(spark, workdir):
    spec = ChangeSpec.of(["k", "a"], keys=["k"])
    capture(frame(spark, [(str(i), "x") for i in range(10)], ["k", "a"]), spec, workdir, 1)
    with pytest.raises(TruncatedSnapshotError):
        capture(frame(spark, [("1", "x")], ["k", "a"]), spec, workdir, 2, 1, min_size_ratio=0.5)
    assert not os.path.exists(os.path.join(workdir, "changes", "run=2"))


def test_nested_values_compare_by_value(spark, workdir):
    schema = "k string, q int, cost decimal(9,2), loc struct<aisle:int,shelf:string>, tags array<string>, seen timestamp"
    spec = ChangeSpec.of(["k", "q", "cost", "loc", "tags", "seen"], keys=["k"], ignored=["seen"])
    import datetime as dt
    from decimal import Decimal

    t1, t0 = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 1)
    old = spark.createDataFrame(
        [("a", 1, Decimal("1.50"), (1, "A"), ["x"], t1), ("b", 1, None, None, [], t1), ("c", 1, None, None, None, t1)], schema
    )
    new = spark.createDataFrame(
        [("a", 1, Decimal("1.5"), (1, "A"), ["x"], t0), ("b", 1, None, None, None, t1), ("c", 1, None, None, None, t1)], schema
    )
    got = {r["k"]: r["change_type"] for r in align(old, new, spec).collect()}
    assert got == {"a": "unchanged", "b": "update", "c": "unchanged"}
    state = next_state(align(old, new, spec))
    assert state.where("k = 'a'").first()["seen"] == t1
    assert changes(align(old, new, spec)).count() == 1
