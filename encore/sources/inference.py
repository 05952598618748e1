"""Loading headered CSV without a declared schema, with types worked out from all values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _fits(value: Column) -> dict[str, Column]:
    """Whether a value can be read as each type, in the order in which types are preferred."""
    return {
        "int": value.rlike(_WHOLE) & value.try_cast("int").isNotNull(),
        "bigint": value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(_DECIMAL),
        "timestamp": value.rlike(_TIME) & value.try_cast("timestamp_ntz").isNotNull(),
        "boolean": F.lower(value).isin("true", "false"),
    }


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with every column as text, as written; quoted values may hold line breaks."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def column_types(raw: DataFrame) -> DataFrame:
    """One row per text column of ``raw``: ``column_name``, ``data_type`` and ``filled_values``.

    The type is the first of int, bigint, double (also NaN), timestamp, boolean and string
    that every value fits which is neither NULL nor empty; a column without such a value is
    string.  All values of all columns are judged in one aggregate, so a single odd value
    counts wherever it stands.
    """
    results = []
    for name in raw.columns:
        value = F.col("`" + name.replace("`", "``") + "`")
        filled = value.isNotNull() & (value != "")
        n = F.count_if(filled)
        found = F.lit("string")
        for dtype, fits in reversed(_fits(value).items()):
            found = F.when((n > 0) & (F.count_if(filled & fits) == n), dtype).otherwise(found)
        results.append(F.struct(F.lit(name).alias("column_name"), found.alias("data_type"), n.alias("filled_values")))
    return raw.agg(F.array(*results).alias("found")).select(F.inline("found"))


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with the types of :func:`column_types`; reads the values once to find these."""
    raw = read_text_columns(spark, path)
    types = {r["column_name"]: r["data_type"].replace("timestamp", "timestamp_ntz") for r in column_types(raw).collect()}
    return raw.select([F.col("`" + c.replace("`", "``") + "`").try_cast(types[c]).alias(c) for c in raw.columns])
