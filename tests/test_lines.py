"""CSV records assembled from physical lines, against Python's csv reader."""

import csv
import io

import pytest

from tidemark.sources.lines import conform_records, csv_records, malformed, with_header
from tidemark.spec import ChangeSpec

# Invented file contents: quoted commas and line breaks, doubled quotes, empty
# fields, a byte-order mark, carriage returns and short and long records.
FILES = {
    "a.csv": '\ufeffISBN-10,Title,Price\r\n0001,"Hello, world",$1\r\n0002,"Two\r\nlines","£2"\r\n0003,,""\r\n',
    "b.csv": 'ISBN-10,Title,Price\n0004,"He said ""hi""", €3\n0005,short\n0006,a,b,c\n0007,"multi\nline\nfield, with comma",x\n',
}


# Made-up lines with quotes inside unquoted fields, after a closing quote and alone on a line.
FILES["c.csv"] = 'a,b\n1,5" disc\n2,x\n3,"one\n""two"",\n5" three"\n4,"in"out\n"5\n",y\n6,""""\n7,z"\n8,w\n'


def physical_lines(files):
    out = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n")[:-1], start=1):
            out.append((name, 1, i, line))
    return out


def expected_records(files):
    got = {}
    for name, text in files.items():
        clean = "\n".join(l[:-1] if l.endswith("\r") else l for l in text.split("\n")).lstrip("\ufeff")
        reader = csv.reader(io.StringIO(clean, newline=""))
        records = []
        for fields in reader:
            records.append([f if f != "" else None for f in fields])
        got[name] = records
    return got


def test_records_match_python_csv(spark):
    lines = spark.createDataFrame(physical_lines(FILES), "file_name string, extract_id bigint, line_no bigint, line string")
    for block in (2, 3, 1 << 16):
        recs = csv_records(lines, block_size=block).orderBy("file_name", "record").collect()
        got = {}
        for r in recs:
            got.setdefault(r["file_name"], []).append(list(r["fields"]))
        assert got == expected_records(FILES), block
    first_lines = {(r["file_name"], r["record"]): r["line_no"] for r in csv_records(lines, block_size=3).collect()}
    assert first_lines[("b.csv", 5)] == 5 and first_lines[("a.csv", 3)] == 3 and first_lines[("a.csv", 4)] == 5


def test_headers_reach_every_record(spark):
    # Made-up header whose second name holds two line breaks, so that it lies in several blocks.
    files = FILES | {"d.csv": 'k,"na\nme\nd",,v\n1,2,3,4\n"5\n6",7,8,9\n'}
    lines = spark.createDataFrame(physical_lines(files), "file_name string, extract_id bigint, line_no bigint, line string")
    wanted = {name: [field or "" for field in records[0]] for name, records in expected_records(files).items()}
    for block in (1, 2, 3, 1 << 16):
        records = with_header(csv_records(lines, block_size=block)).collect()
        assert all(r["header"] == wanted[r["file_name"]] for r in records), block
        assert len(records) == sum(len(r) - 1 for r in expected_records(files).values())


def test_lines_are_parsed_once(spark):
    lines = spark.createDataFrame(physical_lines(FILES), "file_name string, extract_id bigint, line_no bigint, line string")
    plan = with_header(csv_records(lines))._jdf.queryExecution().optimizedPlan().toString()
    # The lines, and their block totals: no third read for the headers.
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 2


def test_repeated_header_names_keep_the_first_position(spark):
    from tidemark.sources.lines import field_map

    # Made-up header naming one column twice.
    df = spark.createDataFrame([(["k", "a", "a"], ["1", "x", "y"])], "header array<string>, fields array<string>")
    assert df.select(field_map("header", "fields")).first()[0] == {"k": "1", "a": "x"}


def test_malformed_records_are_set_aside(spark):
    lines = spark.createDataFrame(physical_lines(FILES), "file_name string, extract_id bigint, line_no bigint, line string")
    bad = malformed(with_header(csv_records(lines))).collect()
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in bad) == [
        ("b.csv", 3, "too_few_fields"),
        ("b.csv", 4, "too_many_fields"),
    ]
    multi = [r for r in csv_records(lines).collect() if r["file_name"] == "b.csv" and r["record"] == 5][0]
    assert multi["raw"] == '0007,"multi\nline\nfield, with comma",x'


def test_a_header_without_a_declared_column(spark):
    # Made-up file whose header lacks the column "Title".
    lines = spark.createDataFrame([("a.csv", 1, 1, "ISBN-10,Price"), ("a.csv", 1, 2, "0001,$1")], "file_name string, extract_id bigint, line_no bigint, line string")
    spec = ChangeSpec.of(["ISBN-10", "Title"], keys=["ISBN-10"])
    records = with_header(csv_records(lines))
    assert conform_records(records, spec).count() == 0
    with pytest.raises(Exception, match="lacks declared columns: Title"):
        conform_records(records, spec, refuse_incomplete=True).collect()


def test_columns_are_taken_by_header_name(spark):
    # Made-up files: one reorders the columns and adds one, one repeats the declared order, one lacks a column.
    files = {"a.csv": "Extra,Price,ISBN-10,Title\nx,$1,0001,One\ny,$2,0002\n", "b.csv": "ISBN-10,Title,Price\n0003,,$3\n0004,Four,$4,more\n", "c.csv": "ISBN-10,Title\n0005,Five\n"}
    lines = spark.createDataFrame(physical_lines(files), "file_name string, extract_id bigint, line_no bigint, line string")
    spec = ChangeSpec.of(["ISBN-10", "Title", "Price"], keys=["ISBN-10"])
    got = conform_records(with_header(csv_records(lines)), spec, only_well_formed=False)
    assert got.columns == ["file_name", "extract_id", "line_no", "ISBN-10", "Title", "Price"]
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(2, "0001", "One", "$1"), (2, "0003", None, "$3"), (3, "0002", None, "$2"), (3, "0004", "Four", "$4")]
