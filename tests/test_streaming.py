"""Delivery handling: which deliveries apply, and repeated micro-batches."""

import datetime as dt
import os

from frames import rows
from tidemark.spec import ChangeSpec
from tidemark.streaming import DeliveryCapture, skipped_deliveries

SPEC = ChangeSpec.of(["k", "a"], keys=["k"])
NOTICE = "delivery_id bigint, extract_id bigint, extract_date date, delivered_at timestamp"


def day(d):
    return dt.date(2026, 3, d)


def at(d, h):
    return dt.datetime(2026, 3, d, h)


def test_redelivered_and_late_deliveries(spark):
    # Made-up manifest: extract 3 delivered twice, extract 4 arriving after extract 5.
    manifest = spark.createDataFrame(
        [
            (1, 2, "s", day(2), at(2, 5)),
            (2, 3, "s", day(3), at(3, 5)),
            (3, 3, "s", day(3), at(3, 9)),
            (4, 5, "s", day(5), at(5, 5)),
            (5, 4, "s", day(4), at(5, 7)),
            (6, 4, "t", day(4), at(5, 7)),
        ],
        "delivery_id bigint, extract_id bigint, source string, extract_date date, delivered_at timestamp",
    )
    assert rows(skipped_deliveries(manifest)) == [(3, 3, "s", "redelivered"), (5, 4, "s", "late")]


def test_handler_applies_each_extract_once_and_repeats_exactly(spark, workdir):
    extracts = spark.createDataFrame(
        [(2, "1", "x"), (2, "2", "y"), (3, "1", "z"), (4, "1", "q"), (5, "3", "w")], "extract_id bigint, k string, a string"
    )
    handler = DeliveryCapture(extracts, SPEC, workdir)
    batches = [
        [(1, 2, day(2), at(2, 5))],
        [(2, 3, day(3), at(3, 5)), (3, 3, day(3), at(3, 9))],
        [(4, 5, day(5), at(5, 5))],
        [(5, 4, day(4), at(5, 7))],
    ]
    for i, notices in enumerate(batches):
        handler(spark.createDataFrame(notices, NOTICE), i)
    decisions = sorted((r["delivery_id"], r["action"]) for r in handler.decisions(spark).collect())
    assert decisions == [(1, "applied"), (2, "applied"), (3, "redelivered"), (4, "applied"), (5, "late")]
    assert sorted(n for n in os.listdir(os.path.join(workdir, "state"))) == ["run=2", "run=3", "run=5"]
    before = rows(spark.read.parquet(os.path.join(workdir, "changes")))
    handler(spark.createDataFrame(batches[2][:1], NOTICE), 2)
    assert rows(spark.read.parquet(os.path.join(workdir, "changes"))) == before
    state = rows(spark.read.parquet(os.path.join(workdir, "state", "run=5")))
    assert state == [("3", "w")]
