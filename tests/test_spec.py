import pytest

from tidemark.functions.naming import from_state_layout, to_state_layout
from tidemark.spec import ChangeSpec, RoleError, state_name


def test_state_names_fold_separators_only():
    assert state_name("Qty in Stock") == "PCPQty_in_Stock"
    assert state_name("ISBN-10") == "PCPISBN-10"
    assert state_name("a \t,;{}()b") == "PCPa_b"
    assert state_name("a.b") == "PCPa.b"


def test_roles_in_declared_order_and_ignore_beats_key():
    spec = ChangeSpec.of(["k", "a", "note", "b"], keys=["k", "note"], ignored=["note"])
    assert spec.key_columns == ("k",)
    assert spec.compared_columns == ("a", "b")
    assert spec.ignored_columns == ("note",)
    assert spec.faults() == [("key_and_ignored", "note")]
    spec.validate()


def test_blocking_faults():
    assert ("no_key", None) in ChangeSpec.of(["a"], ignored=["a"]).faults()
    with pytest.raises(RoleError):
        ChangeSpec.of(["k", "KeyHash"], keys=["k"]).validate()
    clash = ChangeSpec.of(["k", "Qty in Stock", "qty_in_stock"], keys=["k"])
    assert [f for f in clash.faults() if f[0] == "name_collision"] == [
        ("name_collision", "Qty in Stock"),
        ("name_collision", "qty_in_stock"),
    ]
    with pytest.raises(RoleError):
        clash.validate()


def test_state_layout_round_trip(spark):
    spec = ChangeSpec.of(["ISBN-10", "Title", "Qty in Stock"], keys=["ISBN-10"], ignored=["Title"])
    df = spark.createDataFrame([("1", "t", "3", "kh", "vh")], ["ISBN-10", "Title", "Qty in Stock", "keyhash", "nonkeyhash"])
    stored = to_state_layout(df, spec)
    assert stored.columns == ["PCPISBN-10", "PCPTitle", "PCPQty_in_Stock", "currentkeyhash", "currentnonkeyhash"]
    back = from_state_layout(stored, spec)
    assert back.columns == df.columns
    assert back.collect() == df.collect()
