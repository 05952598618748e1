"""Parsing play times, validity filters, enrichment and input counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import is_night, play_hour, play_time
from encore.operators.catalog import PLAYS_PER_TASK, join_catalog
from encore.params import DEFAULTS, check_night_window

log = logging.getLogger(__name__)

LISTEN_COLUMNS = ["user_id", "song_id", "timestamp", "duration_sec", "received_at"]
CATALOG_COLUMNS = ["title", "artist", "genre", "mood"]


def parse_listens(listens: DataFrame) -> DataFrame:
    """Every play, unchanged, plus ``ts``: its valid play time, or NULL.

    No row is dropped and bad text never fails the job.
    """
    return listens.withColumn("ts", play_time("timestamp"))


def with_play_hour(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Every play plus ``ts``, ``hour`` and ``is_night``; the last two are NULL without a valid time."""
    check_night_window(start, end)
    return (
        parse_listens(listens)
        .withColumn("hour", play_hour("ts"))
        .withColumn("is_night", is_night("hour", start, end))
    )


def timed_listens(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Plays with a valid time, with ``ts``, ``hour`` and ``is_night``."""
    return with_play_hour(listens, start, end).where(F.col("ts").isNotNull())


def valid_listens(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Plays with a valid time, columns unchanged plus ``hour`` and ``is_night``."""
    return timed_listens(listens, start, end).select(*LISTEN_COLUMNS, "hour", "is_night")


def bad_timestamp_count(listens: DataFrame) -> DataFrame:
    """One row: ``bad_timestamps``, the plays whose time is missing or not valid."""
    return parse_listens(listens).agg(
        F.count_if(F.col("ts").isNull()).alias("bad_timestamps")
    )


def warn_bad_timestamps(listens: DataFrame) -> int:
    """Count plays without a valid time and log a warning when there are any."""
    bad = bad_timestamp_count(listens).first()["bad_timestamps"]
    if bad:
        log.warning("%d plays have a missing or unparsable timestamp", bad)
    return bad


def enrich_listens(listens: DataFrame, tracks: DataFrame, plays_per_task: int = PLAYS_PER_TASK) -> DataFrame:
    """Every play with title, artist, genre and mood of each catalog row of its song.

    Song ids match as exact text.  A play of an unknown song, or with a NULL song
    id, stays once with NULL catalog fields; a song id listed twice in the
    catalog repeats the play.  Hot songs are spread over several tasks, see
    :func:`encore.operators.catalog.join_catalog`.
    """
    catalog = tracks.select("song_id", *CATALOG_COLUMNS)
    joined = join_catalog(listens.select(*LISTEN_COLUMNS), catalog, "left", plays_per_task)
    return joined.select(*LISTEN_COLUMNS, *CATALOG_COLUMNS)


def dataset_counts(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row: ``total_logs`` and ``total_songs``, the row counts of both inputs.

    Both scans feed one global aggregate through a union, so the result is a
    single job without a cross join.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    logs = listens.select(one.alias("is_log"), zero.alias("is_song"))
    songs = tracks.select(zero.alias("is_log"), one.alias("is_song"))
    return logs.unionByName(songs).agg(
        F.coalesce(F.sum("is_log"), zero).alias("total_logs"),
        F.coalesce(F.sum("is_song"), zero).alias("total_songs"),
    )


def user_play_totals(listens: DataFrame) -> DataFrame:
    """Rows of the raw log per user id (a NULL user is one user), bad timestamps included."""
    return listens.groupBy("user_id").agg(F.count("*").alias("total_plays"))


def late_arrival_counts(listens: DataFrame) -> DataFrame:
    """Per arrival day: plays received, those without a valid time, and those
    that arrived more than an hour after their play time."""
    parsed = parse_listens(listens)
    late = F.col("ts").isNotNull() & (
        F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")
    )
    return parsed.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count("*").alias("received"),
        F.count_if(F.col("ts").isNull()).alias("invalid_time"),
        F.count_if(late).alias("late"),
    )
