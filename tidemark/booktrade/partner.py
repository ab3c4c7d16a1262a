"""The partner's catalogue CSV files, kept as raw physical lines in ``extract_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.booktrade.tables import EXTRACT, PARTNER, roles, table
from tidemark.plans.workspace import new_job_folder
from tidemark.sources.lines import conform_records, csv_records, field_map, malformed, with_header


def parsed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every data record of the partner's files with its fields and its file's header."""
    return with_header(csv_records(table(spark, tables, "extract_lines")))


def parsed_once(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """:func:`parsed_lines` written to a folder first, for jobs that read them several times."""
    records = parsed_lines(spark, tables)
    folder = f"{root or new_job_folder(spark, 'partner-lines')}/records"
    records.write.mode("overwrite").parquet(folder)
    return spark.read.schema(records.schema).parquet(folder)


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Partner records put on the declared columns by header name, in declared order, as text.

    Reordered columns land under their own names, undeclared ones are dropped
    and files lacking a declared column are left out.  Records with a wrong
    field count are included, missing trailing fields as NULL.
    """
    return conform_records(parsed_lines(spark, tables), roles(spark, tables, PARTNER), only_well_formed=False)


def _conflicting_keys(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """(extract, key) pairs carried by two or more different rows; copies combine map-side first."""
    distinct = rows.select(*[F.col(f"`{c}`") for c in dict.fromkeys([EXTRACT, *columns])]).distinct()
    return (
        distinct.groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(F.count(F.lit(1)).alias("_tm_rows"))
        .where(F.col("_tm_rows") > 1)
        .drop("_tm_rows")
    )


def _on_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    return [left[f"`{k}`"].eqNullSafe(right[f"`{k}`"]) for k in keys]


def partner_snapshots(spark: SparkSession, tables: str, records: DataFrame | None = None) -> DataFrame:
    """Partner extracts ready for capture: one row for each key that an extract names.

    A record with a wrong field count, and records that disagree about a key,
    are set aside (see :func:`partner_set_aside`), so one bad line never blocks
    the feed.  Their key is still at the source.  Where an extract has no other
    record of it, the key keeps the row of the extract before, if it had one.
    A file whose header lacks a declared column fails the evaluation: without
    its keys the extract would not be complete.  ``records`` may give the parsed lines.
    """
    spec = roles(spark, tables, PARTNER)
    records = parsed_lines(spark, tables) if records is None else records
    records = records.withColumn("good", F.size("fields") == F.size("header"))
    rows = conform_records(records, spec, only_well_formed=False, refuse_incomplete=True)
    keys = [F.col(f"`{k}`") for k in spec.key_columns]
    row = F.when(F.col("good"), F.struct(*[F.col(f"`{c}`") for c in spec.columns]))
    named = rows.groupBy(EXTRACT, F.struct(*keys).alias("key")).agg(F.min(row).alias("row"), F.max(row).alias("other"), F.max("good").alias("good"))
    named = named.where(F.col("good") | F.exists(F.array("key.*"), lambda k: k.isNotNull()))
    # One row per extract.
    extracts = named.select(EXTRACT).distinct().withColumn("seq", F.row_number().over(Window.orderBy(EXTRACT)))
    by_key = Window.partitionBy("key").orderBy("seq")
    # Extracts that name a key without a gap share the difference of the two numbers.
    spells = named.join(extracts, EXTRACT).withColumn("spell", F.col("seq") - F.row_number().over(by_key))
    agreed = F.when(F.col("row") == F.col("other"), F.col("row"))
    latest = F.last(agreed, ignorenulls=True).over(Window.partitionBy("key", "spell").orderBy("seq"))
    return spells.select(EXTRACT, latest.alias("row")).where("row is not null").select(EXTRACT, "row.*")


def partner_set_aside(spark: SparkSession, tables: str, records: DataFrame | None = None) -> DataFrame:
    """Partner records kept out of every capture run, with the reason.

    ``too_few_fields`` and ``too_many_fields`` come from the field count,
    ``conflicting_key`` from a key named by disagreeing records of one extract.
    ``records`` may give the parsed lines; otherwise they are parsed once and written.
    """
    records = parsed_once(spark, tables) if records is None else records
    spec = roles(spark, tables, PARTNER)
    out = ["file_name", EXTRACT, "line_no", "reason", "text"]
    rows = conform_records(records.withColumn("text", F.col("raw")), spec)
    keys = [EXTRACT, *spec.key_columns]
    bad = _conflicting_keys(rows, keys, list(spec.columns))
    conflicts = rows.join(bad, _on_keys(rows, bad, keys), "left_semi").withColumn("reason", F.lit("conflicting_key"))
    return malformed(records).withColumnRenamed("raw", "text").select(out).unionByName(conflicts.select(out)).withColumnRenamed("text", "raw")


def csv_scan_header(spark: SparkSession, tables: str) -> DataFrame:
    """Every data record of every partner file as a map from header name to text value."""
    records = parsed_lines(spark, tables)
    return records.select("file_name", EXTRACT, "line_no", field_map(F.col("header"), F.col("fields")).alias("fields"))


def quarantine_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose field count differs from their file's header, set aside with the raw text."""
    records = parsed_lines(spark, tables)
    return malformed(records).select(
        "file_name",
        "line_no",
        F.size("fields").cast("bigint").alias("fields"),
        F.size("header").cast("bigint").alias("expected"),
        "reason",
        "raw",
    )


def header_schema_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each file's header against the declared columns: missing, undeclared and reordered columns."""
    spec = roles(spark, tables, PARTNER)
    records = csv_records(table(spark, tables, "extract_lines"))
    header = F.col("fields")
    declared = F.array(*[F.lit(c) for c in spec.columns])
    present_in_header = F.filter(header, lambda n: F.array_contains(declared, n))
    declared_present = F.filter(declared, lambda n: F.array_contains(header, n))
    return records.where(F.col("record") == 1).select(
        "file_name",
        F.filter(declared, lambda n: ~F.array_contains(header, n)).alias("missing"),
        F.filter(header, lambda n: ~F.array_contains(declared, n)).alias("extra"),
        (present_in_header != declared_present).alias("reordered"),
    )
