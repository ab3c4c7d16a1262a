"""Where jobs keep their outputs when the caller names no folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def new_job_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's outputs."""
    return f"{shared_folder(spark)}/tidemark/{label}-{uuid.uuid4().hex}"
