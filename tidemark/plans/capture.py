"""One change-capture run, and a chain of runs.

Layout under a capture root::

    <root>/changes/run=<id>/change_type=<insert|update|delete>/part-*
    <root>/state/run=<id>/part-*.parquet

Run ``n`` reads only ``state/run=<n-1>`` and overwrites only its own two
folders, change sets first and state last, so a failed run can simply be
repeated: the previous state is never touched and a repeat replaces whatever
the failed attempt left.  The first run of a chain reads no state (an initial
load); after that a missing state is an error, not a fresh start.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.functions.columns import col
from tidemark.functions.digest import KEY_DIGEST, strip_fingerprints
from tidemark.operators.align import (
    CHANGE_TYPES,
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    align,
    change_counts,
    initial_pairs,
    match_key,
    prepare,
)
from tidemark.operators.dedupe import DUPLICATE_KEY_MESSAGE, DuplicateKeyError, distinct_rows, one_row_per_key
from tidemark.operators.history import run_order
from tidemark.sources.changes import read_changes, write_changes
from tidemark.sources.csv import conform
from tidemark.sources.state import MissingStateError, open_state, read_state, write_state
from tidemark.spec import ChangeSpec, RoleError


# Rows for one writing task, so that small outputs are not spread over one tiny file per shuffle partition.
ROWS_PER_TASK = 1 << 18


class TruncatedSnapshotError(RuntimeError):
    """The snapshot lost too many of the stored keys; nothing was written."""


def changes_path(root: str, run_id) -> str:
    return f"{root}/changes/run={run_id}"


def state_path(root: str, run_id) -> str:
    return f"{root}/state/run={run_id}"


def _in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has so many rows, in no more tasks than they need; no row is shuffled."""
    return df.coalesce(max(1, -(-rows // ROWS_PER_TASK)))


@dataclass
class CaptureResult:
    """Outcome of one run: keys per class (unchanged included) and where outputs went."""

    run_id: object
    counts: dict[str, int]
    changes_path: str
    state_path: str
    change_format: str
    header: bool
    row_schema: object = field(repr=False)

    def changes(self, spark: SparkSession) -> DataFrame:
        """The run's change rows read back from its output."""
        return read_changes(spark, self.changes_path, self.row_schema, self.change_format, self.header)

    def state(self, spark: SparkSession) -> DataFrame:
        return read_state(spark, self.state_path, self.row_schema)


def capture(
    snapshot: DataFrame,
    spec: ChangeSpec,
    root: str,
    run_id,
    previous_run=None,
    *,
    compare: str = "exact",
    check_keys: bool = True,
    header: bool = True,
    change_format: str = "csv",
    single_file: bool = False,
    min_size_ratio: float | None = None,
    previous_root: str | None = None,
    state_buckets: int | None = None,
) -> CaptureResult:
    """Compare ``snapshot`` with the state of ``previous_run`` and write both outputs.

    The previous state lies under ``root`` too, unless ``previous_root`` names another chain to branch off from.

    Lines equal in all columns count once.  With ``check_keys`` a key carried
    by two different rows fails the run before anything is written.  With
    ``min_size_ratio`` a snapshot holding fewer keys than that share of the
    stored keys fails the run before anything is written (a truncated extract
    would otherwise delete most of the state); 0.5 refuses an extract that
    shrank to less than half.

    With ``state_buckets`` the state is stored in so many buckets of the key, and the
    next run moves only its snapshot to the stored rows.  The number of shuffle partitions is a good
    choice: each task then writes one bucket.

    The run evaluates the comparison once, keeps it cached for the two writes
    and releases it at the end.  Change sets of nested data need
    ``change_format="parquet"``; CSV exports leave out the digest columns.
    """
    spark = snapshot.sparkSession
    spec.validate()
    if any(c.lower() == "change_type" for c in spec.columns):
        raise RoleError("a declared column named change_type would clash with the class column of the change sets")
    rows = prepare(conform(snapshot, spec), spec, compare)
    match_columns = [KEY_DIGEST] if compare == "digest" else list(spec.key_columns)
    snapshot_rows = one_row_per_key(rows, match_columns) if check_keys else distinct_rows(rows)

    previous = None
    if previous_run is not None:
        try:
            previous = open_state(spark, state_path(previous_root or root, previous_run), rows.schema)
        except ValueError as error:
            raise RoleError(f"{error}; changing roles or column order needs a new chain") from None

    # An empty stored state aligns every row as an insert, exactly as an initial load.
    if previous is None:
        pairs = initial_pairs(snapshot_rows, spec, compare)
    else:
        pairs = align(previous, snapshot_rows, spec, compare)
    # Both outputs need only the class and one row per key: the new row for inserts
    # and updates, the stored row otherwise.  Caching that halves what a run keeps.
    row = F.when(F.col("change_type").isin(DELETE, UNCHANGED), F.col("old")).otherwise(F.col("new"))
    classified = pairs.select("change_type", row.alias("r")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        try:
            counts = {r["change_type"]: r["keys"] for r in change_counts(classified).collect()}
        except PySparkException as error:
            if DUPLICATE_KEY_MESSAGE in str(error):
                raise DuplicateKeyError(str(error).split(DUPLICATE_KEY_MESSAGE, 1)[1].split("\n")[0]) from None
            raise
        counts = {t: int(counts.get(t, 0)) for t in CHANGE_TYPES}
        if min_size_ratio is not None and previous is not None:
            stored = counts[UPDATE] + counts[DELETE] + counts[UNCHANGED]
            now = counts[INSERT] + counts[UPDATE] + counts[UNCHANGED]
            if now < min_size_ratio * stored:
                raise TruncatedSnapshotError(f"run {run_id} has {now} keys against {stored} stored keys")
        out = classified.where(F.col("change_type") != UNCHANGED).select("change_type", "r.*")
        if change_format == "csv":
            out = strip_fingerprints(out)
        changed, kept = (sum(counts[t] for t in CHANGE_TYPES if t != left_out) for left_out in (UNCHANGED, DELETE))
        write_changes(_in_few_tasks(out, changed), changes_path(root, run_id), change_format, header, single_file)
        state = _in_few_tasks(classified.where(F.col("change_type") != DELETE).select("r.*"), kept)
        write_state(state, state_path(root, run_id), match_key(state, spec, compare), state_buckets)
    finally:
        classified.unpersist()
    schema = strip_fingerprints(rows).schema if change_format == "csv" else rows.schema
    return CaptureResult(run_id, counts, changes_path(root, run_id), state_path(root, run_id), change_format, header, schema)


def capture_chain(
    snapshots: DataFrame,
    spec: ChangeSpec,
    root: str,
    order_col: str = "extract_id",
    runs: Sequence | None = None,
    previous_run=None,
    stage: bool = False,
    previous_root: str | None = None,
    **options,
) -> list[CaptureResult]:
    """Run :func:`capture` once per snapshot in ``runs`` order (default: ascending ``order_col``).

    Each run reads the state the run before it wrote.  ``previous_run`` names
    an existing state to continue from, under ``previous_root`` if it belongs to
    another chain; by default the first run is an initial load.

    Each run reads its snapshot through a filter on ``order_col``, which reaches
    the scan of a table.  Snapshots that are the result of costly steps, such as
    parsing, are better written once first: with ``stage=True`` they go to
    ``<root>/snapshots``, partitioned by ``order_col``.
    """
    if stage:
        staged = f"{root}/snapshots"
        snapshots.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(order_col).parquet(staged)
        snapshots = snapshots.sparkSession.read.schema(snapshots.schema).parquet(staged)
    if runs is None:
        runs = run_order(snapshots, order_col)
    results = []
    for run in runs:
        snapshot = snapshots.where(col(order_col) == F.lit(run)).drop(order_col)
        results.append(capture(snapshot, spec, root, run, previous_run, previous_root=previous_root, **options))
        previous_run, previous_root = run, None
    return results


def _run_field(results: Sequence[CaptureResult]) -> StructField:
    sample = results[0].run_id
    return StructField("run", StringType() if isinstance(sample, str) else LongType(), True)


def read_chain_changes(
    spark: SparkSession, root: str, results: Sequence[CaptureResult], order_col: str = "extract_id"
) -> DataFrame:
    """Change rows of every run of a chain, with the run id as ``order_col``."""
    if not results:
        raise ValueError("no runs")
    first = results[0]
    partitions = [_run_field(results), StructField("change_type", StringType(), True)]
    df = read_changes(spark, f"{root}/changes", first.row_schema, first.change_format, first.header, partitions)
    return df.withColumnRenamed("run", order_col)


def read_chain_states(
    spark: SparkSession, root: str, results: Sequence[CaptureResult], order_col: str = "extract_id"
) -> DataFrame:
    """Every stored state version of a chain, with the run id as ``order_col``."""
    full = StructType(list(results[0].row_schema.fields) + [_run_field(results)])
    df = spark.read.schema(full).parquet(f"{root}/state")
    return df.select(F.col("run").alias(order_col), *[col(c) for c in results[0].row_schema.names])


__all__ = [
    "CaptureResult",
    "MissingStateError",
    "TruncatedSnapshotError",
    "capture",
    "capture_chain",
    "changes_path",
    "read_chain_changes",
    "read_chain_states",
    "state_path",
]
