"""Per-song play statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import ratio_or_zero
from encore.params import DEFAULTS
from encore.operators.prepare import with_play_hour


def song_stats(listens: DataFrame) -> DataFrame:
    """Per song id of the raw log (NULL is one song): play count and mean duration.

    The mean skips NULL durations and is NULL when all are NULL; the count
    does not skip anything.
    """
    return listens.groupBy("song_id").agg(
        F.avg("duration_sec").alias("avg_duration_sec"),
        F.count("*").alias("play_count"),
    )


def with_title_artist(stats: DataFrame, tracks: DataFrame) -> DataFrame:
    """Attach title and artist of every catalog row of each song; NULL when unknown."""
    return stats.join(tracks.select("song_id", "title", "artist"), "song_id", "left").select(
        "song_id", "title", "artist", "avg_duration_sec", "play_count"
    )


def avg_listen_time_per_song(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Mean listen time and play count per played song, with title and artist, most played first.

    Plays are aggregated per song before the join, so the join sees one row per
    song however hot it is.  Equal counts are ordered by song id, title and
    artist, NULLs first.
    """
    return with_title_artist(song_stats(listens), tracks).orderBy(
        F.desc("play_count"),
        F.asc_nulls_first("song_id"),
        F.asc_nulls_first("title"),
        F.asc_nulls_first("artist"),
    )


def song_night_share(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Per non-null song id: plays, plays with a valid time, night plays and night share."""
    return (
        with_play_hour(listens, start, end)
        .where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count("*").alias("plays"),
            F.count("ts").alias("valid_plays"),
            F.count_if(F.col("is_night")).alias("night_plays"),
        )
        .withColumn("night_share", ratio_or_zero("night_plays", "valid_plays"))
    )


def song_listener_counts(listens: DataFrame) -> DataFrame:
    """Per non-null song id: plays and the exact number of distinct non-null listeners.

    The distinct count runs as two aggregations (per song and user, then per
    song), each combined map-side, so a hot song never gathers its rows in one
    task.
    """
    return (
        listens.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


# Plays shorter than this many seconds count as skips.
SKIP_SECONDS = 30


def song_skip_rates(listens: DataFrame, skip_seconds: int = SKIP_SECONDS) -> DataFrame:
    """Per non-null song id: plays with a usable duration, skips among them and the skip share.

    A usable duration is known and not negative; a skip is a usable play
    shorter than ``skip_seconds``.  Songs without a usable duration get a share
    of 0.0.
    """
    usable = F.col("duration_sec") >= 0
    return (
        listens.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count_if(usable).alias("timed_plays"),
            F.count_if(usable & (F.col("duration_sec") < skip_seconds)).alias("skips"),
        )
        .withColumn("skip_share", ratio_or_zero("skips", "timed_plays"))
    )


def user_skip_rates(listens: DataFrame, skip_seconds: int = SKIP_SECONDS) -> DataFrame:
    """Per non-null user id: plays with a usable duration, skips among them and the skip share.

    Same rules as :func:`song_skip_rates`, grouped by listener.
    """
    usable = F.col("duration_sec") >= 0
    return (
        listens.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(usable).alias("timed_plays"),
            F.count_if(usable & (F.col("duration_sec") < skip_seconds)).alias("skips"),
        )
        .withColumn("skip_share", ratio_or_zero("skips", "timed_plays"))
    )
