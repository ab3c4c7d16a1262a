"""Laws of one comparison, on random small snapshots with NULLs and repeated keys across sides."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frames import rows
from tidemark.operators import align, apply_changes, changes, next_state
from tidemark.spec import ChangeSpec

SPEC = ChangeSpec.of(["k1", "k2", "a", "note"], keys=["k1", "k2"], ignored=["note"])
SCHEMA = "k1 string, k2 string, a string, note string"
values = st.sampled_from(["x", "y", "null", "", None])


def snapshot():
    row = st.tuples(st.sampled_from(["1", "2", "12", None]), st.sampled_from(["3", "23", None]), values, values)
    return st.lists(row, max_size=8).map(lambda rs: list({(r[0], r[1]): r for r in rs}.values()))


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(old=snapshot(), new=snapshot())
def test_laws(spark, old, new):
    o, n = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    pairs = align(o, n, SPEC)
    keys = [(r["k1"], r["k2"]) for r in pairs.collect()]
    assert sorted(keys, key=repr) == sorted({(r[0], r[1]) for r in old + new}, key=repr)
    classes = {(r["k1"], r["k2"]): r["change_type"] for r in pairs.collect()}
    swapped = {(r["k1"], r["k2"]): r["change_type"] for r in align(n, o, SPEC).collect()}
    flip = {"insert": "delete", "delete": "insert", "update": "update", "unchanged": "unchanged"}
    assert swapped == {k: flip[t] for k, t in classes.items()}
    state = next_state(pairs)
    assert rows(state.select("k1", "k2", "a")) == sorted(((r[0], r[1], r[2]) for r in new), key=repr)
    assert rows(apply_changes(o, changes(pairs), ["k1", "k2"])) == rows(state)
    assert {r["change_type"] for r in align(n, n, SPEC).collect()} <= {"unchanged"}
