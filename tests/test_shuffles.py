"""Full rows of all extracts are the bulk of the data, so jobs read and move them once."""

from pyspark.sql import functions as F

from frames import plan_nodes, rows
from tidemark.booktrade import events, tables as booktrade
from tidemark.operators.dedupe import one_row_per_key
from tidemark.operators.history import state_after
from tidemark.plans.capture import capture, capture_chain
from tidemark.spec import ChangeSpec


def test_history_shuffles_once(spark, tables):
    state = state_after(booktrade.catalog_history(spark, tables), booktrade.LAST_EXTRACT)
    assert plan_nodes(state, ") Exchange", "hashpartitioning") == 1


def test_enriched_stock_changes_read_catalogue_rows_once(spark, tables):
    assert plan_nodes(events.enrich_stock_changes(spark, tables), ") Scan parquet", "title#") == 1


def test_book_documents_move_catalogue_rows_once(spark, tables):
    assert plan_nodes(events.publish_book_documents(spark, tables), ") Exchange", "title#") == 1


def test_snapshot_rows_are_dealt_out_before_any_work(spark):
    lines = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "k string, v int")
    once = one_row_per_key(lines, ["k"])
    assert rows(once.select("k", "v")) == [("a", 1), (None, 2)]
    # A plan lists what feeds a node below it.
    dealt, fed_by = once._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert "Aggregate" in dealt and not any(work in fed_by for work in ("Aggregate", "Sort"))


def test_small_outputs_lie_in_one_file(spark, workdir):
    snapshot = spark.range(200).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v")).repartition(4)
    result = capture(snapshot, ChangeSpec.of(["k", "v"], keys=["k"]), workdir, 1, change_format="parquet")
    for written in (result.state(spark), result.changes(spark)):
        assert written.count() == 200 and len(written.inputFiles()) == 1


def test_staged_snapshots_are_worked_out_once(spark, workdir):
    made = spark.sparkContext.accumulator(0)

    def counted(row):
        made.add(1)
        return row

    lines = spark.sparkContext.parallelize([(1, "a", 1), (2, "a", 2), (2, "b", 1)], 2).map(counted)
    snapshots = spark.createDataFrame(lines, "extract_id long, k string, v int")
    results = capture_chain(snapshots, ChangeSpec.of(["k", "v"], keys=["k"]), workdir, change_format="parquet", stage=True)
    assert [r.run_id for r in results] == [1, 2] and results[1].counts["update"] == results[1].counts["insert"] == 1
    assert made.value == 3
