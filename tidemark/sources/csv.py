"""CSV snapshot files, read with every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.columns import col
from tidemark.spec import ChangeSpec, RoleError


def text_schema(spec: ChangeSpec) -> StructType:
    """All declared columns as nullable text, in declared order."""
    return StructType([StructField(c, StringType(), True) for c in spec.columns])


def conform(df: DataFrame, spec: ChangeSpec, cast_types: bool = False) -> DataFrame:
    """Declared columns by name and in declared order; undeclared columns are dropped.

    A declared column that the input lacks is an error, so a reordered or
    widened file can never shift values into the wrong column.
    """
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise RoleError(f"input lacks declared columns {missing}")
    if cast_types:
        return df.select(*[col(c).cast(spec.type_of(c)).alias(c) for c in spec.columns])
    return df.select(*[col(c) for c in spec.columns])


def read_snapshot(
    spark: SparkSession,
    path: str,
    spec: ChangeSpec,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read a CSV snapshot without type inference.

    With ``header=True`` the first line names the columns and values are taken
    by name; without a header they are taken by position in declared order.
    Further reader options (``multiLine``, ``escape``, ...) pass through.
    """
    reader = spark.read.options(**options)
    if header:
        df = reader.csv(path, header=True, inferSchema=False)
        return conform(df, spec)
    return reader.csv(path, header=False, schema=text_schema(spec))


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the path of the file each row came from, as ``source_file``."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))
