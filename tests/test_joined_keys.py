"""The joined-key chain against a model that keeps every copy of every stored row."""

import random
from collections import defaultdict

from frames import rows
from tidemark.booktrade import stock
from tidemark.booktrade.tables import STOCK, roles, stock_rows
from tidemark.operators.joined_keys import joined_key_runs, merged_texts
from tidemark.functions.digest import joined_text
from tidemark.spec import ChangeSpec


def joined_chain(extracts):
    """Runs over ``[(run, {(key, value), ...}), ...]``: merged texts, inserted, updated, deleted and stored rows."""
    text = lambda key: "".join("null" if part is None else part for part in key)
    state = []
    for run, new in extracts:
        by_text = defaultdict(lambda: ([], []))
        for row in new:
            by_text[text(row[0])][0].append(row)
        for row in state:
            by_text[text(row[0])][1].append(row)
        state, merged, inserted, updated, deleted = [], 0, 0, 0, 0
        for fresh, stored in by_text.values():
            merged += len({key for key, _ in fresh + stored}) > 1
            if not stored:
                inserted += len(fresh)
                state += fresh
            elif not fresh:
                deleted += len(stored)
            for n in fresh:
                for s in stored:
                    updated += n[1] != s[1]
                    state.append(s if n[1] == s[1] else n)
        yield run, merged, inserted, updated, deleted, len(state)


def test_random_keys(spark):
    """Made-up two-part keys with NULL parts, many of which give the same text."""
    rng = random.Random(11)
    parts = ["1", "12", "123", "2", "23", "3", None, "null", ""]
    extracts = [(run, {(key, rng.choice("xy")) for key in {(rng.choice(parts), rng.choice(parts)) for _ in range(14)}}) for run in range(1, 7)]
    spec = ChangeSpec.of(["a", "b", "v"], keys=["a", "b"])
    table = spark.createDataFrame([(run, *key, v) for run, lines in extracts for key, v in lines], "seq int, a string, b string, v string")
    table = table.withColumn("text", joined_text(spec.key_columns))
    got = joined_key_runs(table, spec, 6).groupBy("seq").sum("merged", "inserted", "updated", "deleted", "state_rows")
    assert rows(got) == [*joined_chain(extracts)]
    keys = defaultdict(set)
    for key in {key for _, lines in extracts for key, _ in lines}:
        keys["".join("null" if part is None else part for part in key)].add(key)
    assert {r.text for r in merged_texts(table, spec).collect()} == {text for text, held in keys.items() if len(held) > 1}


def test_stock_report(spark, tables):
    spec = roles(spark, tables, STOCK)
    extracts = defaultdict(set)
    for r in stock_rows(spark, tables).collect():
        extracts[r.extract_id].add((tuple(r[k] for k in spec.key_columns), repr([r[c] for c in spec.compared_columns])))
    wanted = [(run, *counts) for run, *counts in joined_chain(sorted(extracts.items())) if counts[0]]
    got = sorted(tuple(r) for r in stock.stock_digest_collision_runs(spark, tables).select(
        "extract_id", "merged_texts", "digest_inserted", "digest_updated", "digest_deleted", "digest_state_rows").collect())
    assert got == wanted
    exact = {r.extract_id: r for r in stock.stock_digest_collision_runs(spark, tables).collect()}
    ordered = sorted(extracts)
    for before, run in zip([None, *ordered], ordered):
        if run in exact:
            old, new = dict(extracts[before]) if before else {}, dict(extracts[run])
            row = exact[run]
            assert (row.exact_inserted, row.exact_deleted, row.exact_state_rows) == (len(new.keys() - old.keys()), len(old.keys() - new.keys()), len(new))
            assert row.exact_updated == sum(new[k] != old[k] for k in new.keys() & old.keys())
