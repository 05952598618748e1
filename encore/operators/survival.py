"""How long listeners stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import ratio
from encore.operators.prepare import with_play_hour
from encore.params import DEFAULTS


def listener_survival(listens: DataFrame, quiet_days: int = 14, night_share: float = DEFAULTS.night_share_min) -> DataFrame:
    """Share of listeners who still play after so many days, night owls and others apart.

    A listener has stopped if they did not play in the log's last ``quiet_days`` days; all others
    are known to have stayed until then, and no longer (the estimator of Kaplan and Meier).
    Listeners who came within these days are left out. Returns, for each ``night_owl`` and number
    of ``days`` that a listener stayed: ``at_risk``, listeners with at least so many days;
    ``stopped``, those who stopped after exactly so many; ``survival``, the share that stays longer.

    The log is reduced to one row per listener in a single pass, and these to one per day.
    """
    day = F.to_date("ts")
    listeners = (
        with_play_hour(listens)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(day).alias("first"), F.max(day).alias("last"), F.count_if("is_night").alias("night"), F.count("*").alias("plays"))
        .where(F.col("last").isNotNull())
    )
    spans = listeners.withColumn("night_owl", (F.col("night") > 0) & (ratio("night", "plays") >= night_share))
    # One row for each kind of listener and pair of days, however many listeners there are.
    spans = spans.groupBy("night_owl", "first", "last").agg(F.count("*").alias("n"))
    end = F.date_sub(F.max("last").over(Window.partitionBy()), quiet_days)
    spans = spans.withColumn("end", end).where(F.col("first") <= F.col("end"))
    days = F.datediff(F.least("last", "end"), "first").alias("days")
    gone = F.when(F.col("last") <= F.col("end"), F.col("n")).otherwise(0)
    steps = spans.groupBy("night_owl", days).agg(F.sum("n").alias("n"), F.sum(gone).alias("stopped"))
    owls = Window.partitionBy("night_owl")
    steps = steps.withColumn("at_risk", F.sum("n").over(owls.orderBy(F.desc("days"))))
    survival = F.product(1 - ratio("stopped", "at_risk")).over(owls.orderBy("days"))
    return steps.select("night_owl", "days", "at_risk", "stopped", survival.alias("survival"))
