"""Spark helpers of the text operators: reading tables, cutting lineage, adding columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans.shared import run_folder, shared_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder, where it outlives any executor."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Unlike a checkpoint, the result has known sizes, by which Spark chooses its joins.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def likely_in(df: DataFrame, some: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among those of ``some``, and a few others, without moving the rest.

    Every task gets a bit for each of 2 to the 26th hashes, at most 8 MB in all, so few others come
    along even for millions of keys.
    """
    hashed = F.pmod(F.xxhash64(key), F.lit(1 << 26)) + 1
    bucket, bit = F.bitmap_bucket_number(hashed), F.bitmap_bit_position(hashed)
    bits = some.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    rows = df.select("*", bucket.alias("_bucket"), bit.alias("_bit"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod("_bit", F.lit(8)).cast("int")) == 1
    return rows.join(F.broadcast(bits), "_bucket").where(is_set).select(df.columns)


def added(df: DataFrame, columns: str) -> T.StructType:
    """Schema of ``df`` with further columns, given as DDL text."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(columns).fields])
