"""The one-pass run history against a plain model of sequential capture runs."""

import os
import random

from pyspark.sql import functions as F

from frames import DATA_DIR, rows
from tidemark.booktrade import reports
from tidemark.operators import change_history, history_changes, state_after
from tidemark.plans import capture_chain, read_chain_changes
from tidemark.spec import ChangeSpec

SPEC = ChangeSpec.of(["k", "a", "b", "note"], keys=["k"], ignored=["note"])


def model_chain(snapshots, spec):
    """Sequential runs over dicts: the definition the history must reproduce."""
    key_at = {c: i for i, c in enumerate(spec.columns)}
    kidx = [key_at[c] for c in spec.key_columns]
    vidx = [key_at[c] for c in spec.compared_columns]
    state, out = {}, []
    for run, lines in snapshots:
        snap = {}
        for line in set(lines):
            snap[tuple(line[i] for i in kidx)] = line
        nxt = {}
        for key, row in snap.items():
            old = state.get(key)
            if old is None:
                out.append((run, "insert", row))
                nxt[key] = row
            elif tuple(old[i] for i in vidx) != tuple(row[i] for i in vidx):
                out.append((run, "update", row))
                nxt[key] = row
            else:
                nxt[key] = old
        for key, old in state.items():
            if key not in snap:
                out.append((run, "delete", old))
        state = nxt
        yield run, out, dict(state)
        out = []


def random_snapshots(seed, runs=6, keys=12):
    rnd = random.Random(seed)
    values = ["x", "y", None, "null", ""]
    snaps = []
    for run in range(1, runs + 1):
        lines = []
        for k in range(keys):
            if rnd.random() < 0.75:
                key = str(k) if rnd.random() < 0.9 else None
                line = (key, rnd.choice(values), rnd.choice(values[:2]), rnd.choice(["n1", "n2", None]))
                lines.append(line)
                if rnd.random() < 0.1:
                    lines.append(line)
        # One line per key: keep the last line of each key.
        by_key = {}
        for line in lines:
            by_key[line[0]] = line
        copies = [l for l in lines if by_key[l[0]] == l]
        snaps.append((run * 10, copies))
    return snaps


def to_frame(spark, snaps):
    data = [(run, *line) for run, lines in snaps for line in lines]
    return spark.createDataFrame(data, "extract_id bigint, k string, a string, b string, note string")


def test_history_matches_sequential_model(spark):
    for seed in range(4):
        snaps = random_snapshots(seed)
        h = change_history(to_frame(spark, snaps), SPEC)
        got_changes = rows(history_changes(h))
        expected_changes, expected_states = [], {}
        for run, out, state in model_chain(snaps, SPEC):
            expected_changes += [(run, t, *r) for t, r in [(t, r) for _, t, r in out]]
            expected_states[run] = sorted(state.values(), key=repr)
        assert got_changes == sorted(expected_changes, key=repr), seed
        for run, state in expected_states.items():
            assert rows(state_after(h, run)) == state, (seed, run)


def test_history_matches_written_chain(spark, workdir, tables):
    lines = spark.read.parquet(f"{tables}/catalog_extracts.parquet")
    spec = ChangeSpec.of(
        ["isbn_10", "title", "author", "publisher", "price", "qty_in_stock"], keys=["isbn_10"], ignored=["title", "author"]
    )
    results = capture_chain(lines, spec, workdir, change_format="parquet")
    written = read_chain_changes(spark, workdir, results)
    computed = history_changes(change_history(lines, spec)).select(*written.columns)
    assert written.exceptAll(computed).count() == 0
    assert computed.exceptAll(written).count() == 0


def test_digest_history_matches_digest_chain(spark, workdir):
    snaps = random_snapshots(7)
    df = to_frame(spark, snaps)
    results = capture_chain(df, SPEC, workdir, compare="digest", change_format="parquet")
    written = read_chain_changes(spark, workdir, results)
    computed = history_changes(change_history(df, SPEC, compare="digest")).select(*written.columns)
    assert rows(written) == rows(computed)


def test_report_laws(spark, tables):
    counts = {r["extract_id"]: r for r in reports.change_counts(spark, tables).collect()}
    previous = 0
    for run in sorted(counts):
        c = counts[run]
        assert c["inserted"] + c["updated"] + c["unchanged"] == c["state_rows"]
        assert c["updated"] + c["deleted"] + c["unchanged"] == previous
        previous = c["state_rows"]
    last = max(counts)
    assert rows(reports.rebuild_state_from_changes(spark, tables, last)) == rows(reports.next_state(spark, tables, last))
    assert rows(reports.apply_changes(spark, tables, last)) == rows(reports.next_state(spark, tables, last))
    current = reports.validity_history(spark, tables).where(F.col("is_current")).drop("valid_from", "valid_to", "is_current")
    assert rows(current) == rows(reports.next_state(spark, tables, last))
    life = reports.key_lifecycle(spark, tables)
    in_last = life.where(F.col("last_seen") == last)
    assert in_last.where(F.col("inserts") - F.col("deletes") != 1).count() == 0
    assert life.where((F.col("last_seen") != last) & (F.col("inserts") != F.col("deletes"))).count() == 0
    assert reports.stale_ignored_values(spark, tables).where(F.col("state_title").isNull() & F.col("extract_title").isNull()).count() == 0


def test_approximations_within_bounds(spark):
    tables = os.path.join(DATA_DIR, "sf0.1")
    exact = {r["extract_id"]: r for r in reports.change_counts(spark, tables).collect()}
    for r in reports.approx_change_counts(spark, tables).collect():
        e = exact[r["extract_id"]]
        for est, true in ((r["inserted"], e["inserted"]), (r["updated"], e["updated"]), (r["deleted"], e["deleted"])):
            assert abs(est - true) <= max(0.1 * true, 100)
    lines = spark.read.parquet(f"{tables}/catalog_extracts.parquet")
    true_keys = {r[0]: r[1] for r in lines.groupBy("extract_id").agg(F.countDistinct("isbn_10")).collect()}
    for r in reports.approx_distinct_keys(spark, tables).collect():
        assert abs(r["approx_keys"] - true_keys[r["extract_id"]]) <= 0.05 * true_keys[r["extract_id"]]


def _plain(name, value):
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if value is None:
        return None
    text = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", value)
    if text.lower() in ("null", ""):
        return None
    if name == "price":
        amount = re.sub(r"^(?:[A-Za-z]{3}[ \t\n\x0b\f\r]*|[$£€][ \t\n\x0b\f\r]*)", "", text)
        try:
            return str(Decimal(amount).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        except InvalidOperation:
            return text
    return text


def test_cosmetic_updates_match_model(spark, tables):
    import pyarrow.parquet as pq

    from models import chain

    columns = ["isbn_10", "title", "author", "publisher", "price", "qty_in_stock"]
    compared = ["publisher", "price", "qty_in_stock"]
    data = pq.read_table(f"{tables}/catalog_extracts.parquet").to_pylist()
    snaps = {}
    for r in data:
        snaps.setdefault(r["extract_id"], []).append(tuple(r[c] for c in columns))
    expected = []
    state = {}
    for run, out, after in chain(sorted(snaps.items()), columns, ["isbn_10"], compared):
        for kind, row in out:
            if kind != "update":
                continue
            old = state[(row[0],)]
            diff = [c for c in compared if old[columns.index(c)] != row[columns.index(c)]]
            if all(_plain(c, old[columns.index(c)]) == _plain(c, row[columns.index(c)]) for c in diff):
                expected.append((run, row[0], tuple(diff)))
        state = after
    got = sorted((r[0], r[1], tuple(r[2])) for r in reports.cosmetic_updates(spark, tables).collect())
    assert expected
    assert got == sorted(expected)


def test_reports_over_a_written_history(spark, tables, workdir):
    h = reports.catalog_history(spark, tables)
    h.write.partitionBy("extract_id").parquet(f"{workdir}/history")
    stored = spark.read.parquet(f"{workdir}/history").select(*h.columns)
    for report in (reports.change_counts, reports.publisher_churn, reports.validity_history, reports.diff_snapshots):
        assert rows(report(spark, tables, history=stored)) == rows(report(spark, tables))


def test_quantiles_within_rank_bound(spark, tables):
    h = reports.stock_history(spark, tables).where((F.col("run_seq") > 1) & (F.col("change_type") == "update"))
    deltas = {}
    for r in h.select("extract_id", "old.qty_on_hand", F.col("new.qty_on_hand").alias("n")).collect():
        old, new = r[1], r["n"]
        if old is not None and new is not None and old != new:
            deltas.setdefault(r["extract_id"], []).append(new - old)
    got = reports.approx_qty_delta_quantiles(spark, tables).collect()
    assert {r["extract_id"] for r in got} == set(deltas)
    for r in got:
        values = sorted(deltas[r["extract_id"]])
        n = len(values)
        below = sum(v < r["delta"] for v in values)
        upto = sum(v <= r["delta"] for v in values)
        target = r["quantile"] * n
        assert below - 0.01 * n - 1 <= target <= upto + 0.01 * n, (r, n)
