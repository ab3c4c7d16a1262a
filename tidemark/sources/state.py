"""Stored state: one Parquet dataset per run, never changed by a later run.

A state version can be stored in buckets of its key.  It is then also a table
of the session's catalog, through which the next run joins it where it lies;
a session that does not know the table reads the same files and shuffles them.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.columns import internal

# Bucket column: the row identity as :func:`tidemark.operators.align.match_key` gives it.
STATE_KEY = internal("key")


def _bucket_table(path: str) -> str:
    return f"tidemark_state_{hashlib.md5(path.encode()).hexdigest()}"


def _missing(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def read_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stored rows at ``path``, or zero rows of ``schema`` when nothing was stored there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not _missing(error):
            raise
        return spark.createDataFrame([], schema)


class MissingStateError(RuntimeError):
    """No state version was stored at the given path."""


def open_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored state version checked against ``schema``, with one listing of its folder.

    Raises :class:`MissingStateError` when nothing was stored at ``path`` and
    ``ValueError`` when the stored columns or types differ from ``schema``
    (changing roles or column order needs a new chain).  A version stored
    without rows reads as zero rows of ``schema``.  One stored in buckets keeps its key column.
    """
    try:
        name = _bucket_table(path)
        stored = spark.table(name) if spark.catalog.tableExists(name) else spark.read.parquet(path)
    except AnalysisException as error:
        if _missing(error):
            raise MissingStateError(f"no state stored at {path}") from None
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise
    found = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields if f.name != STATE_KEY]
    declared = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if found != declared:
        raise ValueError(f"stored columns {found} differ from the declared columns {declared}")
    return stored


def state_exists(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Whether a state version was written at ``path``."""
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not _missing(error):
            raise
        return False
    return True


def write_state(rows: DataFrame, path: str, key: Column | None = None, buckets: int | None = None) -> None:
    """Write a state version, replacing a partial earlier attempt of the same version.

    With ``buckets``, rows are stored in that many buckets of ``key``.  Rows that are already
    partitioned by it are not shuffled again.
    """
    # The table names files outside the warehouse, which stay when it is dropped.
    name = _bucket_table(path)
    rows.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    if buckets is None:
        rows.write.mode("overwrite").parquet(path)
        return
    writer = rows.withColumn(STATE_KEY, key).write.mode("overwrite").format("parquet").option("path", path)
    writer.bucketBy(buckets, STATE_KEY).sortBy(STATE_KEY).saveAsTable(name)
