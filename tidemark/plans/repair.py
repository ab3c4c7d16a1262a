"""Correct a chain of runs whose extracts were captured out of order, or not at all.

Consumers have already received the changes that the chain published.  A
repair branches off from the last state that is still right, repeats the later
runs in the right order, and tells consumers the difference: change rows to
withdraw and change rows to add.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col, internal
from tidemark.plans.capture import CaptureResult, capture_chain, read_chain_changes
from tidemark.spec import ChangeSpec

WITHDRAW, ADD = "withdraw", "add"


def corrections(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Rows found in only one of two sets of change rows, with the ``action`` that leads from the first to the second.

    Rows are compared on all columns by value, NULL equal to NULL.  A row given
    several times more often in one set is reported as many times.
    """
    more = internal("more")
    both = published.withColumn(more, F.lit(-1)).unionByName(corrected.withColumn(more, F.lit(1)))
    differing = both.groupBy(*[col(c) for c in published.columns]).agg(F.sum(more).alias(more)).where(F.col(more) != 0)
    action = F.when(F.col(more) < 0, F.lit(WITHDRAW)).otherwise(F.lit(ADD))
    return differing.select(F.explode(F.array_repeat(action, F.abs(more).cast("int"))).alias("action"), *[col(c) for c in published.columns])


def repair_chain(
    snapshots: DataFrame,
    spec: ChangeSpec,
    root: str,
    published: Sequence[CaptureResult],
    runs: Sequence,
    target: str,
    order_col: str = "extract_id",
    **options,
) -> DataFrame:
    """Bring the chain ``published`` under ``root`` into the order ``runs`` and return the corrections.

    Runs before the first difference stay as they are.  From there on, change
    sets and state versions are written under ``target``, so the published
    ones stay readable; a chain goes on from the last run there.  The corrections
    are written to ``<target>/corrections``.
    """
    spark = snapshots.sparkSession
    old = [r.run_id for r in published]
    same = next((i for i, (a, b) in enumerate(zip(old, runs)) if a != b), min(len(old), len(runs)))
    published_changes = read_chain_changes(spark, root, published, order_col)
    withdrawn = published_changes.where(col(order_col).isin(old[same:]))
    if same < len(runs):
        previous = runs[same - 1] if same else None
        results = capture_chain(
            snapshots, spec, target, order_col, runs=runs[same:], previous_run=previous, previous_root=root, **options
        )
        corrected = read_chain_changes(spark, target, results, order_col)
    else:
        corrected = published_changes.limit(0)
    found = corrections(withdrawn, corrected)
    found.write.mode("overwrite").parquet(f"{target}/corrections")
    return spark.read.schema(found.schema).parquet(f"{target}/corrections")
