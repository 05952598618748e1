"""Listening sessions: runs of plays separated by short gaps.

A listener's plays with a valid time, in time order, form sessions: a new
session starts at the first play and after every gap longer than the session
gap (30 minutes by default).  Gaps are wall-clock differences of the play
times as written.

Plays in the same second change neither the number of sessions nor their length,
so each listener is first reduced to distinct seconds.  These are ordered within
one day at a time, at most 86,400 rows however many plays there are; the first of
a day takes its predecessor from the last of the listener's previous day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.prepare import timed_listens

# Plays further apart than this many seconds belong to different sessions.
SESSION_GAP_SECONDS = 30 * 60


def wall_clock_second(ts: str) -> Column:
    """Seconds of a zone-less time since 1970, the same in every session time zone."""
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def play_gaps(listens: DataFrame) -> DataFrame:
    """Per non-null user and second with a valid play: ``user_id, second`` and ``gap_sec``,
    the seconds since the user's previous one (NULL for the first)."""
    plays = (
        timed_listens(listens)
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", wall_clock_second("ts").alias("second"))
        .distinct()
        .withColumn("day", F.floor(F.col("second") / 86400))
    )
    days = plays.groupBy("user_id", "day").agg(F.max("second").alias("last"))
    before = days.select(
        "user_id", "day", F.lag("last").over(Window.partitionBy("user_id").orderBy("day")).alias("before")
    )
    in_day = F.lag("second").over(Window.partitionBy("user_id", "day").orderBy("second"))
    joined = plays.withColumn("prev", in_day).join(before, ["user_id", "day"])
    gap = F.col("second") - F.coalesce("prev", "before")
    return joined.select("user_id", "second", gap.alias("gap_sec"))


def listening_sessions(listens: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per non-null user with a valid play: ``sessions`` and ``mean_session_sec``,
    the mean time from a session's first to its last play (0 for one-play sessions)."""
    gaps = play_gaps(listens)
    new_session = F.col("gap_sec").isNull() | (F.col("gap_sec") > gap_seconds)
    per_user = gaps.groupBy("user_id").agg(
        F.count_if(new_session).alias("sessions"),
        F.sum(F.when(~new_session, F.col("gap_sec")).otherwise(F.lit(0))).alias("session_sec"),
    )
    return per_user.select(
        "user_id",
        "sessions",
        (F.col("session_sec").cast("double") / F.col("sessions").cast("double")).alias(
            "mean_session_sec"
        ),
    )
