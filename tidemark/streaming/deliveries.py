"""Continuous capture from a stream of extract deliveries.

Each delivery notice (one row: ``delivery_id``, ``extract_id``,
``extract_date``, ``delivered_at``) says that a complete extract is ready.
A :class:`DeliveryCapture` handler, plugged into ``foreachBatch``, turns every
notice into at most one capture run, in delivery order:

* a delivery of an extract that was already processed is ignored (``redelivered``);
* a delivery whose extract date is earlier than that of an extract already
  processed is skipped (``late``); applying it would roll the state back;
* any other delivery is one run against the state the previous run stored.

Decisions are written per micro-batch under ``<root>/deliveries/batch=<id>``
and runs use the layout of :mod:`tidemark.plans.capture`, all with overwrite
semantics, so a micro-batch repeated after a restart reads the decisions of
the earlier batches only and reproduces exactly the same outputs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import col
from tidemark.plans.capture import capture
from tidemark.spec import ChangeSpec

DECISIONS_SCHEMA = (
    "batch bigint, position int, delivery_id bigint, extract_id bigint, extract_date date, action string"
)
APPLIED, REDELIVERED, LATE = "applied", "redelivered", "late"


def skipped_deliveries(manifest: DataFrame) -> DataFrame:
    """Deliveries a capture must not apply, per source in delivery order.

    A delivery is ``redelivered`` when an earlier delivery of the source had the
    same extract, else ``late`` when its extract date is earlier than that of an
    earlier delivery.  Skipped deliveries never raise the newest applied date
    (a redelivery repeats a date already seen, a late one is below it), so the
    running maximum over all earlier deliveries is the one over applied ones.
    """
    order = [F.col("delivered_at"), F.col("delivery_id")]
    by_source = Window.partitionBy("source").orderBy(*order)
    by_extract = Window.partitionBy("source", "extract_id").orderBy(*order)
    newest = F.max("extract_date").over(by_source.rowsBetween(Window.unboundedPreceding, -1))
    reason = (
        F.when(F.row_number().over(by_extract) > 1, F.lit(REDELIVERED))
        .when(F.col("extract_date") < newest, F.lit(LATE))
    )
    return (
        manifest.select("delivery_id", "extract_id", "source", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


class DeliveryCapture:
    """``foreachBatch`` handler running one capture per applicable delivery.

    ``extracts`` holds the lines of all extracts with ``extract_id``; a run
    selects its extract with a filter on it.
    """

    def __init__(self, extracts: DataFrame, spec: ChangeSpec, root: str, **capture_options):
        self.extracts = extracts
        self.spec = spec
        self.root = root
        self.options = {"change_format": "parquet", **capture_options}

    @property
    def decisions_path(self) -> str:
        return f"{self.root}/deliveries"

    def decisions(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Decisions written so far, optionally only those of batches before ``before_batch``."""
        try:
            df = spark.read.schema(DECISIONS_SCHEMA).parquet(self.decisions_path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
                raise
            df = spark.createDataFrame([], DECISIONS_SCHEMA)
        return df if before_batch is None else df.where(F.col("batch") < F.lit(before_batch))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A micro-batch carries a handful of delivery notices, one row each.
        notices = batch.select("delivery_id", "extract_id", "extract_date", "delivered_at").orderBy(
            "delivered_at", "delivery_id"
        ).collect()
        applied = (
            self.decisions(spark, batch_id)
            .where(F.col("action") == APPLIED)
            .orderBy("batch", "position")
            .select("extract_id", "extract_date")
            .collect()
        )
        seen = {r["extract_id"] for r in applied}
        newest = max((r["extract_date"] for r in applied), default=None)
        previous = applied[-1]["extract_id"] if applied else None
        rows = []
        for position, notice in enumerate(notices):
            if notice["extract_id"] in seen:
                action = REDELIVERED
            elif newest is not None and notice["extract_date"] < newest:
                action = LATE
            else:
                snapshot = self.extracts.where(col("extract_id") == F.lit(notice["extract_id"])).drop("extract_id")
                capture(snapshot, self.spec, self.root, notice["extract_id"], previous, **self.options)
                action, previous = APPLIED, notice["extract_id"]
                seen.add(notice["extract_id"])
                newest = notice["extract_date"] if newest is None else max(newest, notice["extract_date"])
            rows.append((batch_id, position, notice["delivery_id"], notice["extract_id"], notice["extract_date"], action))
        spark.createDataFrame(rows, DECISIONS_SCHEMA).write.mode("overwrite").parquet(
            f"{self.decisions_path}/batch={batch_id}"
        )


def start_delivery_capture(
    notices: DataFrame, handler: DeliveryCapture, checkpoint: str, available_now: bool = True
):
    """Start the streaming query feeding delivery notices to ``handler``.

    With ``available_now`` the query processes what has arrived and stops; a
    later start with the same checkpoint resumes after the last completed batch.
    """
    writer = notices.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def processed_runs(spark: SparkSession, handler: DeliveryCapture) -> DataFrame:
    """Applied runs in processing order: ``seq`` from 1 and ``extract_id``."""
    applied = handler.decisions(spark).where(F.col("action") == APPLIED)
    order = Window.orderBy("batch", "position")
    return applied.select(F.row_number().over(order).alias("seq"), "extract_id")


def running_change_counts(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Change rows per applied run and class (zeros included) with running totals per class.

    ``runs`` has one row per applied run (``seq``, ``extract_id``), a few per day.
    """
    per_run = changes.groupBy("extract_id", "change_type").agg(F.count(F.lit(1)).alias("rows"))
    grid = runs.select("seq", "extract_id", F.explode(F.array(*[F.lit(t) for t in ("insert", "update", "delete")])).alias("change_type"))
    counted = grid.join(per_run, ["extract_id", "change_type"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    total = F.sum("rows").over(
        Window.partitionBy("change_type").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counted.select("extract_id", "change_type", F.col("rows").cast("bigint"), total.cast("bigint").alias("running_total"))
