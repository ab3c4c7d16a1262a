"""Partner CSV jobs on the real raw lines, against Python's csv module and a plain chain."""

import os

import pyarrow.parquet as pq
import pytest

from frames import DATA_DIR, rows
from models import chain, csv_files
from tidemark.booktrade import jobs, partner


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(DATA_DIR, request.param)


def raw_lines(tables):
    t = pq.read_table(f"{tables}/extract_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t], {r["file_name"]: r["extract_id"] for r in t}


def test_records_headers_and_quarantine(spark, folder):
    tables = folder
    lines, extract_of = raw_lines(tables)
    files = csv_files(lines)
    expected_maps, expected_bad = set(), set()
    for name, records in files.items():
        header = [h or "" for h in records[0][1]]
        for first, fields in records[1:]:
            n = min(len(header), len(fields))
            expected_maps.add((name, extract_of[name], first, tuple(sorted(zip(header[:n], fields[:n]), key=repr))))
            if len(fields) != len(header):
                reason = "too_few_fields" if len(fields) < len(header) else "too_many_fields"
                expected_bad.add((name, first, len(fields), len(header), reason))
    got_maps = {
        (r["file_name"], r["extract_id"], r["line_no"], tuple(sorted(r["fields"].items(), key=repr)))
        for r in partner.csv_scan_header(spark, tables).collect()
    }
    assert got_maps == expected_maps
    got_bad = {
        (r["file_name"], r["line_no"], r["fields"], r["expected"], r["reason"])
        for r in partner.quarantine_bad_lines(spark, tables).collect()
    }
    assert got_bad == expected_bad
    declared = ["ISBN-10", "Title", "Author", "Publisher", "Price", "Qty in Stock"]
    for r in partner.header_schema_check(spark, tables).collect():
        header = files[r["file_name"]][0][1]
        assert list(r["missing"]) == [c for c in declared if c not in header]
        assert list(r["extra"]) == [c for c in header if c not in declared]
        assert r["reordered"] == ([c for c in header if c in declared] != [c for c in declared if c in header])


def test_records_on_declared_columns(spark, folder):
    lines, extract_of = raw_lines(folder)
    declared = ["ISBN-10", "Title", "Author", "Publisher", "Price", "Qty in Stock"]
    wanted = []
    for name, records in csv_files(lines).items():
        header = records[0][1]
        if set(declared) <= set(header):
            wanted += [(name, extract_of[name], no, *(dict(zip(header, fields)).get(c) for c in declared)) for no, fields in records[1:]]
    assert rows(partner.conform_schema(spark, folder)) == sorted(wanted, key=repr)


def test_partner_chain_matches_model(spark, folder):
    tables = folder
    lines, extract_of = raw_lines(tables)
    declared = ["ISBN-10", "Title", "Author", "Publisher", "Price", "Qty in Stock"]
    per_extract = {}
    for name, records in csv_files(lines).items():
        header = records[0][1]
        for _, fields in records[1:]:
            row = dict(zip(header, fields))
            good = len(fields) == len(header)
            if good or row.get("ISBN-10") is not None:
                of_key = per_extract.setdefault(extract_of[name], {}).setdefault(row.get("ISBN-10"), set())
                of_key |= {tuple(row[c] for c in declared)} if good else set()
    # A key without one agreed row is still at the source: it keeps the row it had the day before.
    snapshots, before = [], {}
    for ext in sorted(per_extract):
        before = {k: next(iter(found)) if len(found) == 1 else before.get(k) for k, found in per_extract[ext].items()}
        before = {k: row for k, row in before.items() if row}
        snapshots.append((ext, list(before.values())))
    expected = sorted(
        ((run, t, *row) for run, out, _ in chain(snapshots, declared, ["ISBN-10"], ["Publisher", "Price", "Qty in Stock"]) for t, row in out),
        key=repr,
    )
    got = sorted((tuple(r) for r in jobs.capture_from_csv(spark, tables).collect()), key=repr)
    assert got == expected
    assert not [r for r in got if r[1] == "delete" and r[2] in per_extract[r[0]]]
    set_aside = partner.partner_set_aside(spark, tables).collect()
    assert {r["reason"] for r in set_aside} <= {"too_few_fields", "too_many_fields", "conflicting_key"}


def test_partner_duplicate_keys_match_model(spark, folder):
    from tidemark.booktrade import checks

    lines, extract_of = raw_lines(folder)
    declared = ["ISBN-10", "Title", "Author", "Publisher", "Price", "Qty in Stock"]
    groups = {}
    for name, records in csv_files(lines).items():
        header = [h or "" for h in records[0][1]]
        if not all(c in header for c in declared):
            continue
        for _, fields in records[1:]:
            n = min(len(header), len(fields))
            row = {}
            for h, v in zip(header[:n], fields[:n]):
                row.setdefault(h, v)
            values = tuple(row.get(c) for c in declared)
            groups.setdefault((extract_of[name], values[0]), []).append(values)
    expected = sorted(
        ((ext, key, len(rs), len(set(rs))) for (ext, key), rs in groups.items() if len(rs) >= 2), key=repr
    )
    got = sorted(
        (
            (r["extract_id"], r["key_text"], r["lines"], r["distinct_rows"])
            for r in checks.duplicate_key_report(spark, folder).collect()
            if r["source"] == "partner"
        ),
        key=repr,
    )
    assert got == expected
