"""Capture jobs over the book trade's extracts that write change sets and state versions.

Each job writes under ``root`` (by default a fresh folder below the cluster's
``spark.checkpoint.dir``) in the layout of :mod:`tidemark.plans.capture` and
returns what it wrote, read back.  Jobs that start in the middle of a chain
first store the state the earlier runs leave, computed from the run history in
one pass instead of replaying every run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from tidemark.booktrade.chain_sql import (
    CATALOG_DIGEST_EVENTS_SQL,
    CATALOG_EVENTS_SQL,
    CATALOG_KEYS,
    CATALOG_COMPARED,
    CATALOG_VALUES,
    DELIVERED_IN_TIME_SQL,
    STOCK_EVENTS_SQL,
    STOCK_KEYS,
    STOCK_VALUES,
    chain_events_sql,
    emitted,
)
from tidemark.booktrade.partner import parsed_once, partner_set_aside, partner_snapshots
from tidemark.booktrade.tables import (
    CATALOG,
    EXTRACT,
    LAST_EXTRACT,
    MIN_SIZE_RATIO,
    NEW_EXTRACT,
    PARTNER,
    STOCK,
    catalog_history,
    catalog_lines,
    roles,
    stock_rows,
    table,
)
from tidemark.functions.columns import col
from tidemark.functions.compare import utc_instant
from tidemark.functions.naming import to_state_layout
from tidemark.operators.history import run_order, state_after
from tidemark.plans.capture import (
    CaptureResult,
    capture,
    capture_chain,
    read_chain_changes,
    read_chain_states,
    state_path,
)
from tidemark.plans.legacy import export_legacy_state, read_legacy_state
from tidemark.plans.repair import repair_chain
from tidemark.plans.roles import capture_with_new_roles, changes_with_reason
from tidemark.plans.workspace import new_job_folder
from tidemark.sources.state import read_state, write_state
from tidemark.spec import ChangeSpec, spec_from_roles
from tidemark.streaming.deliveries import skipped_deliveries

CATALOG_COLUMNS = ["isbn_10", "title", "author", "publisher", "price", "qty_in_stock"]


def seed_state(spark: SparkSession, tables: str, root: str, extract_id: int) -> int | None:
    """Store, as its own version, the state the catalogue chain leaves before ``extract_id``.

    Returns the id of that previous run, or None when ``extract_id`` is the first extract.
    """
    runs = run_order(catalog_lines(spark, tables), EXTRACT)
    earlier = [r for r in runs if r < extract_id]
    if not earlier:
        return None
    spec = roles(spark, tables, CATALOG)
    history = catalog_history(spark, tables, runs=earlier)
    state = state_after(history, earlier[-1]).select(*[col(c) for c in spec.columns])
    write_state(state, state_path(root, earlier[-1]))
    return earlier[-1]


def _snapshot(lines: DataFrame, extract_id: int) -> DataFrame:
    return lines.where(col(EXTRACT) == F.lit(extract_id)).drop(EXTRACT)


def capture_catalog_run(
    spark: SparkSession, tables: str, extract_id: int, root: str, **options
) -> CaptureResult:
    """The catalogue run on ``extract_id`` against the state of the runs before it."""
    options.setdefault("min_size_ratio", MIN_SIZE_RATIO)
    previous = seed_state(spark, tables, root, extract_id)
    spec = roles(spark, tables, CATALOG)
    return capture(_snapshot(catalog_lines(spark, tables), extract_id), spec, root, extract_id, previous, **options)


def capture_changes(spark: SparkSession, tables: str, extract_id: int = LAST_EXTRACT, root: str | None = None) -> DataFrame:
    """One catalogue capture run: change rows of ``extract_id``, as written."""
    root = root or new_job_folder(spark, "capture")
    result = capture_catalog_run(spark, tables, extract_id, root, change_format="parquet")
    return result.changes(spark).select("change_type", *CATALOG_COLUMNS)


def initial_load(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """First run with no stored state: every distinct row of the first extract is an insert."""
    root = root or new_job_folder(spark, "initial")
    lines = catalog_lines(spark, tables)
    first = run_order(lines, EXTRACT)[0]
    result = capture(_snapshot(lines, first), roles(spark, tables, CATALOG), root, first, None, change_format="parquet")
    return result.changes(spark).select("change_type", *CATALOG_COLUMNS)


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def catalog_chain(spark: SparkSession, tables: str, root: str, **options) -> list[CaptureResult]:
    """Every catalogue extract captured in order, each run reading the previous run's state.

    A truncated extract (fewer than half the stored keys) stops the chain before its run writes anything.
    """
    options.setdefault("min_size_ratio", MIN_SIZE_RATIO)
    options.setdefault("state_buckets", _buckets(spark))
    return capture_chain(catalog_lines(spark, tables), roles(spark, tables, CATALOG), root, EXTRACT, **options)


def capture_all_extracts(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Change rows of every catalogue run of a chain, as written by the runs."""
    root = root or new_job_folder(spark, "chain")
    results = catalog_chain(spark, tables, root, change_format="parquet")
    return read_chain_changes(spark, root, results).select(EXTRACT, "change_type", *CATALOG_COLUMNS)


def capture_digest_mode(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The catalogue chain matched and compared by the legacy digests; digests are stored with the state."""
    root = root or new_job_folder(spark, "digest")
    results = catalog_chain(spark, tables, root, compare="digest", change_format="parquet")
    return read_chain_changes(spark, root, results).select(
        EXTRACT, "change_type", *CATALOG_COLUMNS, "keyhash", "nonkeyhash"
    )


def capture_stock_changes(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The stock chain: composite key with a nullable part, typed and nested values compared by value."""
    root = root or new_job_folder(spark, "stock")
    spec = roles(spark, tables, STOCK)
    results = capture_chain(
        stock_rows(spark, tables), spec, root, EXTRACT, change_format="parquet", min_size_ratio=MIN_SIZE_RATIO, state_buckets=_buckets(spark)
    )
    changes = read_chain_changes(spark, root, results)
    # Extract timestamps are UTC wall-clock values; report them as instants.
    wall_clock = {f.name for f in changes.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    return changes.select(
        EXTRACT, "change_type", *[utc_instant(col(c)).alias(c) if c in wall_clock else col(c) for c in spec.columns]
    )


def change_csv_export(spark: SparkSession, tables: str, extract_id: int = NEW_EXTRACT, root: str | None = None) -> DataFrame:
    """The run on ``extract_id`` exported as CSV with a header, one file per non-empty class, read back."""
    root = root or new_job_folder(spark, "export")
    result = capture_catalog_run(spark, tables, extract_id, root, change_format="csv", header=True, single_file=True)
    return result.changes(spark).select("change_type", *CATALOG_COLUMNS)


def state_write(spark: SparkSession, tables: str, extract_id: int = LAST_EXTRACT, root: str | None = None) -> DataFrame:
    """The state after ``extract_id`` written as that run's version (twice: a repeat replaces), read back."""
    root = root or new_job_folder(spark, "state")
    spec = roles(spark, tables, CATALOG)
    state = state_after(catalog_history(spark, tables), extract_id).select(*[col(c) for c in spec.columns])
    path = state_path(root, extract_id)
    # Both writes take the same rows, which are worked out once.
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_state(state, path)
        write_state(state, path)
    finally:
        state.unpersist()
    return read_state(spark, path, state.schema)


def state_rollover(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Run the catalogue chain and count the rows of every state version afterwards."""
    root = root or new_job_folder(spark, "rollover")
    results = catalog_chain(spark, tables, root, change_format="parquet")
    versions = spark.createDataFrame(
        [(i + 1, r.run_id) for i, r in enumerate(results)],
        StructType([StructField("version", IntegerType(), False), StructField(EXTRACT, LongType(), False)]),
    )
    sizes = read_chain_states(spark, root, results).groupBy(EXTRACT).agg(F.count(F.lit(1)).alias("state_rows"))
    return versions.join(sizes, EXTRACT, "left").select(
        "version", EXTRACT, F.coalesce("state_rows", F.lit(0)).alias("state_rows")
    )


def state_scan(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Read the state the first run stored, and a state that was never stored (no rows, same columns)."""
    root = root or new_job_folder(spark, "scan")
    lines = catalog_lines(spark, tables)
    first = run_order(lines, EXTRACT)[0]
    result = capture(_snapshot(lines, first), roles(spark, tables, CATALOG), root, first, None, change_format="parquet")
    stored = read_state(spark, result.state_path, result.row_schema)
    never = read_state(spark, state_path(root, "never"), result.row_schema)
    return stored.unionByName(never).select(*CATALOG_COLUMNS)


def state_consistency(states: DataFrame, rows: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Per run: stored keys, extract keys, and keys on one side only or differing in compared values.

    ``states`` holds every state version with the run id in ``extract_id``;
    ``rows`` the extracts' lines.  One full outer join on (run, key) for all runs.
    """
    keys, compared = list(spec.key_columns), list(spec.compared_columns)

    def side(df, tag):
        return df.select(
            col(EXTRACT).alias(f"{tag}_run"),
            F.struct(*[col(k) for k in keys]).alias(f"{tag}_k"),
            F.struct(*[col(c) for c in compared]).alias(f"{tag}_v"),
        )

    s = side(states, "s")
    e = side(rows.select(EXTRACT, *[col(c) for c in spec.columns]).distinct(), "e")
    j = s.join(e, (F.col("s_run") == F.col("e_run")) & (F.col("s_k") == F.col("e_k")), "full_outer")
    run = F.coalesce("s_run", "e_run")
    bad = F.col("s_k").isNull() | F.col("e_k").isNull() | ~F.col("s_v").eqNullSafe(F.col("e_v"))
    return j.groupBy(run.alias(EXTRACT)).agg(
        F.count("s_k").alias("state_rows"),
        F.count("e_k").alias("extract_keys"),
        F.count(F.when(bad, F.lit(1))).alias("mismatches"),
    )


def state_consistency_check(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Run the catalogue chain, then check every stored version against its extract."""
    root = root or new_job_folder(spark, "consistency")
    results = catalog_chain(spark, tables, root, change_format="parquet")
    spec = roles(spark, tables, CATALOG)
    return state_consistency(read_chain_states(spark, root, results), catalog_lines(spark, tables), spec)


def exchange_legacy_state(
    spark: SparkSession, tables: str, extract_id: int = LAST_EXTRACT, root: str | None = None
) -> DataFrame:
    """The state after ``extract_id`` written in the legacy layout, read back under user names and named as stored."""
    root = root or new_job_folder(spark, "legacy")
    spec = roles(spark, tables, CATALOG)
    state = state_after(catalog_history(spark, tables), extract_id).select(*[col(c) for c in spec.columns])
    path = f"{root}/legacy_state"
    export_legacy_state(state, spec, path)
    return to_state_layout(read_legacy_state(spark, path, spec), spec)


def capture_from_csv(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The partner chain: CSV records parsed from raw lines, taken by header name, captured per extract.

    Malformed records and keys named by disagreeing records are set aside
    (see :func:`tidemark.booktrade.partner.partner_set_aside`) and never reach a run.
    """
    root = root or new_job_folder(spark, "partner")
    spec = roles(spark, tables, PARTNER)
    results = capture_chain(partner_snapshots(spark, tables), spec, root, EXTRACT, change_format="parquet", stage=True)
    return read_chain_changes(spark, root, results).select(EXTRACT, "change_type", *[col(c) for c in spec.columns])


def delivered_runs(manifest: DataFrame, source: str) -> tuple[list[int], list[int]]:
    """Extracts of ``source`` as a stream applies them, which skips late ones, and all delivered ones by date."""
    manifest = manifest.where(F.col("source") == source)
    skipped = skipped_deliveries(manifest).select("delivery_id")
    applied = manifest.join(skipped, "delivery_id", "left_anti").orderBy("delivered_at", "delivery_id")
    first = F.min(F.struct("delivered_at", "delivery_id"))
    every = manifest.groupBy(EXTRACT, "extract_date").agg(first.alias("first")).orderBy("extract_date", "first")
    # One row per delivery.
    return [r[EXTRACT] for r in applied.collect()], [r[EXTRACT] for r in every.collect()]


def repair_late_extracts(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Work catalogue extracts that came too late for the stream into its chain; return the corrections.

    The chain of runs without late extracts lies under ``<root>/published``,
    the corrected runs and the corrections under ``<root>/repaired``.
    """
    root = root or new_job_folder(spark, "repair")
    lines, spec = catalog_lines(spark, tables), roles(spark, tables, CATALOG)
    applied, every = delivered_runs(table(spark, tables, "extract_manifest"), CATALOG)
    options = {"change_format": "parquet", "min_size_ratio": MIN_SIZE_RATIO}
    published = capture_chain(lines, spec, f"{root}/published", EXTRACT, runs=applied, **options)
    found = repair_chain(lines, spec, f"{root}/published", published, every, f"{root}/repaired", EXTRACT, **options)
    return found.select("action", EXTRACT, "change_type", *CATALOG_COLUMNS)


def switch_column_roles(
    spark: SparkSession, tables: str, first_extract: int = NEW_EXTRACT, root: str | None = None
) -> DataFrame:
    """The catalogue chain, in which runs from ``first_extract`` on also compare the columns ignored before."""
    root = root or new_job_folder(spark, "roles")
    lines, old = catalog_lines(spark, tables), roles(spark, tables, CATALOG)
    new = ChangeSpec.of(old.columns, keys=old.key_columns, types=old.types)
    results = capture_with_new_roles(
        lines, old, new, root, first_extract, EXTRACT, change_format="parquet", min_size_ratio=MIN_SIZE_RATIO
    )
    found = changes_with_reason(lines, old, root, results, EXTRACT)
    return found.select(EXTRACT, "change_type", *CATALOG_COLUMNS, "new_roles_only")


def chain_class_counts(spark: SparkSession, root: str, results: list[CaptureResult]) -> DataFrame:
    """Keys per run and class of a written chain, read back from its outputs.

    Inserted, updated and deleted keys come from the change sets; unchanged keys
    are the stored keys that neither an insert nor an update produced.
    """
    changed = read_chain_changes(spark, root, results).groupBy(EXTRACT, "change_type").agg(
        F.count(F.lit(1)).alias("keys")
    )
    stored = read_chain_states(spark, root, results).groupBy(EXTRACT).agg(F.count(F.lit(1)).alias("stored"))
    fresh = changed.where(F.col("change_type").isin("insert", "update")).groupBy(EXTRACT).agg(
        F.sum("keys").alias("fresh")
    )
    unchanged = stored.join(fresh, EXTRACT, "left").select(
        EXTRACT,
        F.lit("unchanged").alias("change_type"),
        (F.col("stored") - F.coalesce("fresh", F.lit(0))).alias("keys"),
    )
    return changed.unionByName(unchanged).where(F.col("keys") > 0)


def capture_many_sources(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Capture every configured source; refuse faulty roles before reading data; count keys per class.

    Refused sources and their faults are written to ``<root>/refused``.  Each
    accepted source keeps its own state and change outputs under ``<root>/<source>``.
    Partner records set aside (malformed, or a key with disagreeing records)
    are written to ``<root>/partner_set_aside`` and stay out of every run.
    The sources' chains are independent, so they run side by side as
    concurrent Spark jobs from separate driver threads.
    """
    root = root or new_job_folder(spark, "sources")
    role_table = table(spark, tables, "role_specs")
    # The role table is configuration: a few rows per source.
    sources = [r[0] for r in role_table.select("source").distinct().orderBy("source").collect()]
    specs = {source: spec_from_roles(role_table, source) for source in sources}
    refused = [(s, problem, column) for s, spec in specs.items() for problem, column in spec.blocking_faults()]
    spark.createDataFrame(refused, "source string, problem string, column_name string").write.mode(
        "overwrite"
    ).parquet(f"{root}/refused")
    accepted = [s for s in sources if not specs[s].blocking_faults()]

    def run(source: str) -> DataFrame:
        source_root = f"{root}/{source}"
        if source == PARTNER:
            records = parsed_once(spark, tables, source_root)
            partner_set_aside(spark, tables, records).write.mode("overwrite").parquet(f"{root}/partner_set_aside")
            snapshots = partner_snapshots(spark, tables, records)
        else:
            snapshots = {CATALOG: catalog_lines, STOCK: stock_rows}[source](spark, tables)
        results = capture_chain(
            snapshots,
            specs[source],
            source_root,
            EXTRACT,
            change_format="parquet",
            min_size_ratio=None if source == PARTNER else MIN_SIZE_RATIO,
            stage=source == PARTNER,
        )
        return chain_class_counts(spark, source_root, results).select(F.lit(source).alias("source"), "*")

    with ThreadPoolExecutor(max_workers=max(1, len(accepted))) as pool:
        counted = list(pool.map(run, accepted))
    out = counted[0]
    for more in counted[1:]:
        out = out.unionByName(more)
    return out.select("source", EXTRACT, "change_type", F.col("keys").cast("bigint"))


# DuckDB statements of what the jobs return, over the tables as views of their names.
def _changes_sql(events: str, where: str, extra: str = "", with_run: bool = True) -> str:
    run = "extract_id, " if with_run else ""
    return events + f"""
SELECT {run}change_type, {emitted(CATALOG_COLUMNS)}{extra}
FROM events WHERE change_type <> 'unchanged' {where}
"""


def _state_sql(where: str, select: str | None = None) -> str:
    cols = select or ", ".join(f"s_{c} AS {c}" for c in CATALOG_COLUMNS)
    return CATALOG_EVENTS_SQL + f"""
SELECT {cols} FROM events WHERE change_type <> 'delete' AND {where}
"""


CAPTURE_CHANGES_SQL = _changes_sql(CATALOG_EVENTS_SQL, f"AND extract_id = {LAST_EXTRACT}", with_run=False)
INITIAL_LOAD_SQL = _changes_sql(CATALOG_EVENTS_SQL, "AND seq = 1", with_run=False)
CAPTURE_ALL_EXTRACTS_SQL = _changes_sql(CATALOG_EVENTS_SQL, "")
CAPTURE_DIGEST_MODE_SQL = _changes_sql(
    CATALOG_DIGEST_EVENTS_SQL,
    "",
    ", md5(coalesce(CASE WHEN change_type = 'delete' THEN o_isbn_10 ELSE n_isbn_10 END, 'null')) AS keyhash, "
    "md5(" + " || ".join(
        f"coalesce(CASE WHEN change_type = 'delete' THEN o_{c} ELSE n_{c} END, 'null')" for c in ("publisher", "price", "qty_in_stock")
    ) + ") AS nonkeyhash",
)
CHANGE_CSV_EXPORT_SQL = CATALOG_EVENTS_SQL + f"""
SELECT change_type, {", ".join(f"nullif(CASE WHEN change_type = 'delete' THEN o_{c} ELSE n_{c} END, '') AS {c}" for c in CATALOG_COLUMNS)}
FROM events WHERE change_type <> 'unchanged' AND extract_id = {NEW_EXTRACT}
"""
STATE_WRITE_SQL = _state_sql(f"extract_id = {LAST_EXTRACT}")
STATE_SCAN_SQL = _state_sql("seq = 1")
STATE_ROLLOVER_SQL = CATALOG_EVENTS_SQL + """
SELECT seq AS version, extract_id, count(*) FILTER (WHERE change_type <> 'delete') AS state_rows
FROM events GROUP BY seq, extract_id
"""
STATE_CONSISTENCY_CHECK_SQL = CATALOG_EVENTS_SQL + """
SELECT extract_id,
       count(*) FILTER (WHERE change_type <> 'delete') AS state_rows,
       count(*) FILTER (WHERE change_type <> 'delete') AS extract_keys,
       count(*) FILTER (WHERE change_type <> 'delete' AND (s_publisher IS DISTINCT FROM n_publisher
                        OR s_price IS DISTINCT FROM n_price OR s_qty_in_stock IS DISTINCT FROM n_qty_in_stock)) AS mismatches
FROM events GROUP BY extract_id
"""
EXCHANGE_LEGACY_STATE_SQL = _state_sql(
    f"extract_id = {LAST_EXTRACT}",
    ", ".join(f"s_{c} AS PCP{c}" for c in CATALOG_COLUMNS)
    + ", md5(coalesce(s_isbn_10, 'null')) AS currentkeyhash, md5("
    + " || ".join(f"coalesce(s_{c}, 'null')" for c in ("publisher", "price", "qty_in_stock"))
    + ") AS currentnonkeyhash",
)
CAPTURE_STOCK_CHANGES_SQL = STOCK_EVENTS_SQL + f"""
SELECT extract_id, change_type, {emitted(STOCK_KEYS + STOCK_VALUES)}
FROM events WHERE change_type <> 'unchanged'
"""

_PUBLISHED_SQL = chain_events_sql(DELIVERED_IN_TIME_SQL, CATALOG_KEYS, CATALOG_VALUES, CATALOG_COMPARED)
_DELIVERED_SQL = chain_events_sql(
    "(SELECT * FROM catalog_extracts WHERE extract_id IN (SELECT extract_id FROM extract_manifest))", CATALOG_KEYS, CATALOG_VALUES, CATALOG_COMPARED
)
REPAIR_LATE_EXTRACTS_SQL = f"""
WITH published AS (SELECT * FROM ({_changes_sql(_PUBLISHED_SQL, "")})), corrected AS (SELECT * FROM ({_changes_sql(_DELIVERED_SQL, "")}))
SELECT 'withdraw' AS action, * FROM (SELECT * FROM published EXCEPT ALL SELECT * FROM corrected)
UNION ALL SELECT 'add', * FROM (SELECT * FROM corrected EXCEPT ALL SELECT * FROM published)
"""
