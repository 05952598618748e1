"""Plays whose players number them: one row per play, and plays that run at the same time.

A numbered play may be delivered several times: copied, sent again days later, or
corrected.  The delivery received last holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.prepare import parse_listens
from encore.operators.sessions import wall_clock_second

# What decides between deliveries of one play, most important first.
DELIVERY_ORDER = ("received_at", "duration_sec", "timestamp", "song_id", "user_id")


def deduplicated_plays(deliveries: DataFrame) -> DataFrame:
    """One row per ``play_id``: its delivery with the latest ``received_at``, unchanged.

    Ties go to the greatest duration, then the greatest timestamp, song and user;
    NULL is below every value, as in Spark's order of structs.  Plays that agree in
    all but their number are real repeats and all stay.  An ordinary aggregate, so
    a play delivered very often is reduced before the shuffle.
    """
    last = F.max(F.struct(*DELIVERY_ORDER)).alias("last")
    columns = ("user_id", "song_id", "timestamp", "duration_sec", "received_at")
    return deliveries.groupBy("play_id").agg(last).select("play_id", *(F.col("last").getField(c).alias(c) for c in columns))


def overlapping_plays(deliveries: DataFrame) -> DataFrame:
    """Per non-null user: ``plays``, how many of them overlap another, and the most at one moment.

    A play runs from its time for ``duration_sec`` seconds, the end excluded, in
    wall-clock time; plays without a valid time or a duration above 0 are ignored.

    Starts and ends are first summed per user and second.  Running totals are then
    taken within one day of a user, at most 86,400 rows however many plays there
    are, on top of what the days before left running.  A play that starts while
    another runs overlaps it; one that starts alone overlaps another exactly if
    something happens before it ends, as that can only be another start.
    """
    start = wall_clock_second("ts")
    plays = (
        parse_listens(deduplicated_plays(deliveries))
        .where("user_id IS NOT NULL AND ts IS NOT NULL AND duration_sec > 0")
        .select("user_id", start.alias("start"), (start + F.col("duration_sec")).alias("until"))
    )
    begins = plays.select("user_id", F.col("start").alias("second"), F.lit(1).alias("started"), F.lit(1).alias("change"), "until")
    ends = plays.select("user_id", F.col("until").alias("second"), F.lit(0), F.lit(-1), F.lit(None).cast("bigint"))
    seconds = (
        begins.union(ends)
        .groupBy("user_id", "second")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"), F.max("until").alias("until"))
        .withColumn("day", F.floor(F.col("second") / 86400))
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = (
        seconds.groupBy("user_id", "day")
        .agg(F.sum("change").alias("change"), F.min("second").alias("first"))
        .select(
            "user_id",
            "day",
            (F.sum("change").over(by_day) - F.col("change")).alias("carried"),
            F.lead("first").over(by_day).alias("next_day"),
        )
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("second")
    moments = (
        seconds.withColumn("running", F.sum("change").over(in_day))
        .withColumn("next", F.lead("second").over(in_day))
        .join(days, ["user_id", "day"])
        .select(
            "user_id",
            "started",
            "until",
            (F.col("running") + F.col("carried")).alias("running"),
            F.coalesce("next", "next_day").alias("next"),
        )
    )
    shared = F.when((F.col("running") > 1) | (F.col("next") < F.col("until")), F.col("started")).otherwise(F.lit(0))
    return moments.groupBy("user_id").agg(
        F.sum("started").alias("plays"),
        F.sum(shared).alias("overlapping"),
        F.max("running").alias("most_at_once"),
    )
