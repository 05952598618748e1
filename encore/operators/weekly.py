"""Analyses by calendar week: who comes back, and the weekly song chart.

Weeks run from Monday to Sunday by the date of the play time as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import ratio
from encore.operators.prepare import timed_listens

CHART_SIZE = 20


def week_of(ts: str) -> Column:
    """The Monday of a play time's week."""
    return F.trunc(F.to_date(ts), "week")


def listener_retention(listens: DataFrame) -> DataFrame:
    """Per week of first play and later week: listeners who play then, and their share.

    A listener belongs to the week of the earliest valid play time.  Each listener is
    first reduced to distinct weeks, so a heavy one has no more rows than the log has
    weeks.  Pairs of weeks without such a listener are absent.
    """
    weeks = (
        timed_listens(listens)
        .where(F.col("user_id").isNotNull())
        .select("user_id", week_of("ts").alias("week"))
        .distinct()
        .withColumn("first_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    later = (F.datediff("week", "first_week") / 7).cast("int")
    counts = weeks.groupBy("first_week", later.alias("weeks_later")).agg(F.count("*").alias("listeners"))
    # Everyone plays in their first week, which makes it the largest count.
    everyone = F.max("listeners").over(Window.partitionBy("first_week"))
    return counts.withColumn("share", ratio(F.col("listeners"), everyone))


def weekly_song_chart(listens: DataFrame, n: int = CHART_SIZE) -> DataFrame:
    """The ``n`` most played songs of each week, ranked, with their rank in the week before.

    Ties are broken by song id ascending.  ``last_week_rank`` is NULL for a song that
    was not in the chart of the calendar week before.  Each task sends at most ``n``
    songs of a week to the ranking.
    """
    plays = (
        timed_listens(listens)
        .where(F.col("song_id").isNotNull())
        .groupBy(week_of("ts").alias("week"), "song_id")
        .agg(F.count("*").alias("plays"))
    )
    order = Window.partitionBy("week").orderBy(F.desc("plays"), F.asc("song_id"))
    chart = plays.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    before = Window.partitionBy("song_id").orderBy("week")
    is_last_week = F.datediff("week", F.lag("week").over(before)) == 7
    return chart.select(
        "week", "rank", "song_id", "plays", F.when(is_last_week, F.lag("rank").over(before)).alias("last_week_rank")
    )
