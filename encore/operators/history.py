"""How each listener's favourite genre changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import best_of
from encore.operators.catalog import catalog_copies, join_catalog
from encore.operators.prepare import timed_listens


def favorite_genre_history(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Periods in which a listener's favourite genre stayed the same: user_id, genre, from_day, until_day.

    On any day the favourite is the genre with most enriched plays so far, with ties as in
    :func:`encore.functions.best_of`. The last period of a listener is open: its ``until_day`` is NULL.

    Plays so far never fall, so the favourite is the best of all running counts up to the day, and
    no listener's genres have to be compared day by day. After counting, a listener has at most one
    row per genre and day, and one shuffle by listener serves all further steps.
    """
    plays = timed_listens(listens).where(F.col("user_id").isNotNull()).select("user_id", "song_id", F.to_date("ts").alias("day"))
    daily = (
        join_catalog(plays, catalog_copies(tracks, "genre"))
        .groupBy("user_id", "genre", "day")
        .agg(F.sum(F.coalesce("copies", F.lit(1).cast("bigint"))).alias("plays"))
        .repartition("user_id")
    )
    so_far = F.sum("plays").over(Window.partitionBy("user_id", "genre").orderBy("day"))
    best = daily.withColumn("plays", so_far).groupBy("user_id", "day").agg(best_of("plays", "genre").alias("best"))
    days = Window.partitionBy("user_id").orderBy("day")
    favorites = best.select("user_id", "day", F.max("best").over(days).getField("genre").alias("genre"))
    before = F.lag(F.struct("genre")).over(days)
    starts = favorites.withColumn("before", before).where("before IS NULL OR NOT before.genre <=> genre")
    return starts.select("user_id", "genre", F.col("day").alias("from_day"), F.date_sub(F.lead("day").over(days), 1).alias("until_day"))
