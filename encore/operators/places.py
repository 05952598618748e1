"""Places in an order within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.storage import written


def with_places(rows: DataFrame, group: str, order: list[Column], weight: str) -> DataFrame:
    """``rows`` with ``place``, from 1 in each ``group``, and ``group_weight``, the group's sum of ``weight``.

    A ranking window would sort each group in one task. Here the rows of all groups are sorted
    together and cut into ranges, so that a large group fills several; a row's place is its place
    in the range plus what the group has in earlier ones. ``group`` must not be NULL and ``order``
    should leave no ties. The sorted rows are written to the shared checkpoint folder when called.
    """
    order = [F.col(group), *order]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = written(ranges.withColumn("_row", F.monotonically_increasing_id()), "places")
    found = found.withColumn("_range", F.shiftright("_row", 33))
    parts = found.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"), F.sum(weight).alias("_w"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(group, "_range", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"), F.sum("_w").over(whole).alias("group_weight"))
    return found.join(parts, [group, "_range"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")
