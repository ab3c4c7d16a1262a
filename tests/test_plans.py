"""Plans stay in the JVM: one join per comparison, no Python evaluation, key shuffles shared."""

import re

from pyspark.sql import functions as F

from frames import rows
from tidemark.operators import align, change_counts, change_history, guard_unique_keys
from tidemark.operators.align import match_key
from tidemark.operators.dedupe import one_row_per_key
from tidemark.sources.state import open_state, write_state
from tidemark.spec import ChangeSpec

SPEC = ChangeSpec.of(
    ["isbn_10", "title", "author", "publisher", "price", "qty_in_stock"], keys=["isbn_10"], ignored=["title", "author"]
)
PYTHON = r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def extract(spark, tables, extract_id):
    lines = spark.read.parquet(f"{tables}/catalog_extracts.parquet")
    return lines.where(F.col("extract_id") == extract_id).drop("extract_id")


def test_one_join_and_no_python_in_a_comparison(spark, tables):
    new = guard_unique_keys(extract(spark, tables, 2026030601).distinct(), ["isbn_10"])
    p = plan(align(extract(spark, tables, 2026030501), new, SPEC))
    assert len(re.findall(r"SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin", p)) == 1
    assert not re.search(PYTHON, p) and "ExistingRDD" not in p
    # The duplicate-key guard and the join share one shuffle of the new side by key.
    assert len(re.findall(r"Exchange hashpartitioning\(_tm_key", p)) == 1
    assert "PushedFilters: [IsNotNull(extract_id), EqualTo(extract_id,2026030601)]" in p


def test_history_is_one_shuffle_by_key(spark, tables):
    lines = spark.read.parquet(f"{tables}/catalog_extracts.parquet")
    p = plan(change_history(lines, SPEC))
    assert not re.search(PYTHON, p)
    assert len(re.findall(r"Exchange hashpartitioning\(isbn_10#", p)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
    assert "BroadcastHashJoin" in p


def test_stored_state_is_joined_where_it_lies(spark, tables, workdir):
    old, new = extract(spark, tables, 2026030501).distinct(), extract(spark, tables, 2026030601)
    path, buckets = f"{workdir}/state", 4
    write_state(old, path, match_key(old, SPEC, "exact"), buckets)
    pairs = align(open_state(spark, path, old.schema), one_row_per_key(new, ["isbn_10"]), SPEC)
    p = plan(pairs)
    # The one shuffle moves the snapshot by its key.
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
    assert "Bucketed: true" in p and "SelectedBucketsCount: 4 out of 4" in p
    assert rows(change_counts(pairs)) == rows(change_counts(align(old, new.distinct(), SPEC)))
    # A session whose catalog does not know the table reads the same files.
    files = spark.read.parquet(path)
    assert rows(files.select(old.columns)) == rows(old)
    assert len({name.rsplit("_", 1)[1] for name in files.inputFiles()}) == len(files.inputFiles()) <= buckets


def test_repeated_state_write_may_drop_its_buckets(spark, workdir):
    path = f"{workdir}/state"
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    write_state(df, path, F.struct("k"), 3)
    write_state(df, path, F.struct("k"), 2)
    assert rows(open_state(spark, path, df.schema).select("k", "v")) == rows(df)
    write_state(df, path)
    assert rows(open_state(spark, path, df.schema)) == rows(df)
