"""Tables that an operator writes half way, so that a lost executor costs one step and not the whole job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.workspace import new_job_folder


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus: one row per document, with ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the cluster's shared checkpoint folder and read back from there."""
    spark = df.sparkSession
    folder = new_job_folder(spark, label)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
