"""Where jobs put intermediate and output folders when the caller names none."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Every executor and the driver can reach it, so jobs keep state and results
    there rather than on one machine's disk.  Fails when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return os.path.join(shared_root(spark), "encore", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder and read it back.

    For results that later steps read several times: they outlive any executor,
    and Spark knows their sizes when it chooses joins.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
