"""Change sets: one output per run, one folder per non-empty change class.

Rows are written partitioned by ``change_type``, so a class without rows has
no folder and the classes are written in parallel by all tasks.  With
``single_file=True`` each class goes to one task and one file, which suits
small exports only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from tidemark.functions.columns import col

# CSV dialect that keeps padding and quotes: inner quotes are doubled, values
# are not trimmed, and records may hold line breaks inside quotes.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writable(schema: StructType) -> bool:
    return all(isinstance(f.dataType, AtomicType) for f in schema.fields)


def write_changes(
    change_rows: DataFrame,
    path: str,
    fmt: str = "csv",
    header: bool = True,
    single_file: bool = False,
) -> None:
    """Write inserted, updated and deleted rows under ``path``/change_type=<class>/."""
    rows = change_rows.where(F.col("change_type").isin("insert", "update", "delete"))
    if fmt == "csv" and not csv_writable(rows.schema):
        raise ValueError("nested or binary columns cannot be written as CSV; use fmt='parquet'")
    if single_file:
        rows = rows.repartition("change_type")
    # Static overwrite replaces the whole run folder, so no class folder of a failed attempt survives,
    # whatever the session's partition overwrite mode.
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("change_type").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=str(header).lower(), **CSV_OPTIONS)
    writer.save(path)


def read_changes(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "csv",
    header: bool = True,
    partitions: list[StructField] | None = None,
) -> DataFrame:
    """Read change sets back: partition columns first, then the row columns.

    ``schema`` describes the row columns; ``partitions`` the folder levels below
    ``path`` (default: ``change_type`` only; a chain adds ``run`` in front).
    """
    partitions = partitions or [StructField("change_type", StringType(), True)]
    full = StructType(list(schema.fields) + list(partitions))
    reader = spark.read.schema(full).format(fmt)
    if fmt == "csv":
        reader = reader.options(header=str(header).lower(), multiLine="true", **CSV_OPTIONS)
    try:
        df = reader.load(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        df = spark.createDataFrame([], full)
    lead = [p.name for p in partitions if p.name != "change_type"]
    return df.select(*[col(c) for c in lead], "change_type", *[col(c) for c in schema.names])
