"""Reading the input tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.sources import schemas


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table with a declared schema; no inference pass.

    Parquet is the default.  ``fmt="csv"`` reads headered CSV: columns are
    matched by header name, whatever their order, and cast to the declared
    types; a value that does not fit its type, or an empty field, is NULL, and
    a declared column the files lack (such as ``received_at`` in older logs) is
    NULL throughout.  A missing path fails here, when the DataFrame is
    created, before any job runs, on any file system Spark can reach.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
        return raw.select(
            [
                (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in raw.columns
                 else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ]
        )
    raise ValueError(f"unsupported table format {fmt!r}")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from a folder of Parquet tables, with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), schemas.INPUTS[name])
