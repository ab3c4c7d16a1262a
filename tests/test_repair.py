"""Chains that are corrected or continued under other roles, against sequential models."""

import random
from collections import Counter

from frames import rows
from models import chain
from tidemark.booktrade import jobs
from tidemark.booktrade.tables import CATALOG, catalog_lines, roles
from tidemark.operators.align import DELETE, UPDATE
from tidemark.plans.capture import capture_chain, read_chain_changes, read_chain_states, state_path
from tidemark.plans.repair import ADD, repair_chain
from tidemark.spec import ChangeSpec

COLUMNS = ["k", "note", "v"]
SPEC = ChangeSpec.of(COLUMNS, keys=["k"], ignored=["note"])
SCHEMA = "extract_id long, k string, note string, v string"


def made_up_extracts(runs, seed):
    """Random small extracts with NULL values, whose notes change more often than what is compared."""
    rng = random.Random(seed)
    return {run: [(k, rng.choice("abc"), rng.choice(["1", "2", None])) for k in "pqrstuvw" if rng.random() < 0.8] for run in runs}


def model_changes(extracts, order):
    return [(run, kind, *row) for run, out, _ in chain([(r, extracts[r]) for r in order], COLUMNS, ["k"], ["v"]) for kind, row in out]


def table_of(spark, extracts):
    return spark.createDataFrame([(run, *row) for run, lines in extracts.items() for row in lines], SCHEMA)


def test_repaired_chain_is_the_chain_in_order(spark, workdir):
    extracts = made_up_extracts(range(1, 7), seed=5)
    snapshots = table_of(spark, extracts)
    in_time, every = [1, 2, 4, 6], [1, 2, 3, 4, 5, 6]
    published = capture_chain(snapshots, SPEC, f"{workdir}/a", runs=in_time, change_format="parquet")
    states = rows(read_chain_states(spark, f"{workdir}/a", published))
    found = repair_chain(snapshots, SPEC, f"{workdir}/a", published, every, f"{workdir}/b", change_format="parquet")
    balance = Counter(map(tuple, read_chain_changes(spark, f"{workdir}/a", published).collect()))
    for action, *change in found.collect():
        balance[tuple(change)] += 1 if action == ADD else -1
    assert +balance == Counter(model_changes(extracts, every)) and min(balance.values()) >= 0
    assert {r.extract_id for r in found.collect()} <= {3, 4, 5, 6}
    assert rows(read_chain_states(spark, f"{workdir}/a", published)) == states
    last = [state for _, _, state in chain([(r, extracts[r]) for r in every], COLUMNS, ["k"], ["v"])][-1]
    assert rows(spark.read.parquet(state_path(f"{workdir}/b", 6))) == sorted(last.values(), key=repr)


def test_chain_in_order_needs_no_repair(spark, workdir):
    snapshots = table_of(spark, made_up_extracts(range(1, 4), seed=6))
    published = capture_chain(snapshots, SPEC, f"{workdir}/a", change_format="parquet")
    assert repair_chain(snapshots, SPEC, f"{workdir}/a", published, [1, 2, 3], f"{workdir}/b").count() == 0


def test_first_extract_may_be_the_late_one(spark, workdir):
    extracts = made_up_extracts(range(1, 4), seed=7)
    snapshots = table_of(spark, extracts)
    published = capture_chain(snapshots, SPEC, f"{workdir}/a", runs=[2, 3], change_format="parquet")
    found = repair_chain(snapshots, SPEC, f"{workdir}/a", published, [1, 2, 3], f"{workdir}/b", change_format="parquet")
    added = {tuple(r)[1:] for r in found.collect() if r.action == ADD}
    assert added == set(model_changes(extracts, [1, 2, 3])) - set(model_changes(extracts, [2, 3]))


def test_new_roles_continue_the_stored_state(spark, tables):
    first, spec = 2026030601, roles(spark, tables, CATALOG)
    columns, compared = list(spec.columns), list(spec.compared_columns)
    extracts = {}
    for extract_id, *row in catalog_lines(spark, tables).select("extract_id", *columns).collect():
        extracts.setdefault(extract_id, []).append(tuple(row))
    wanted, state = [], {}
    for run in sorted(extracts):
        before, now = state, {row[0]: row for row in extracts[run]}
        looked_at = [columns.index(c) for c in (compared if run < first else columns[1:])]
        values = lambda row, places: [row[i] for i in places]
        state = {}
        for key, row in now.items():
            old = before.get(key)
            same = old is not None and values(old, looked_at) == values(row, looked_at)
            state[key] = old if same else row
            if not same:
                only = old is not None and values(old, map(columns.index, compared)) == values(row, map(columns.index, compared))
                wanted.append((run, "insert" if old is None else UPDATE, *row, only))
        wanted += [(run, DELETE, *row, False) for key, row in before.items() if key not in now]
    got = rows(jobs.switch_column_roles(spark, tables, first))
    assert got == sorted(wanted, key=repr)
    assert any(r[-1] for r in got)
