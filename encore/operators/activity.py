"""One shared aggregate of the log, from which several analyses derive.

Jobs that need per-user genre counts, per-user night figures and per-song
statistics together (the batch report, the scatter of loyalty against night
share) count the log once per ``(user_id, song_id)`` and derive everything else
from those counts.  The log is scanned and shuffled once; the counts are
combined map-side, so a heavy listener or song never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import best_of, ratio_or_zero
from encore.params import DEFAULTS
from encore.operators.catalog import copies_with_primary, weighted, with_catalog
from encore.operators.prepare import with_play_hour


def play_activity(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Per ``(user_id, song_id)``: plays, valid plays, night plays and duration sum and count."""
    return (
        with_play_hour(listens, start, end)
        .groupBy("user_id", "song_id")
        .agg(
            F.count("*").alias("n"),
            F.count("ts").alias("valid_n"),
            F.count_if(F.col("is_night")).alias("night_n"),
            F.sum(F.col("duration_sec").cast("double")).alias("duration_sum"),
            F.count("duration_sec").alias("duration_n"),
        )
    )


def genre_counts_of(activity: DataFrame, tracks: DataFrame) -> DataFrame:
    """Enriched plays per ``(user_id, genre)``."""
    return (
        with_catalog(activity.select("user_id", "song_id", "n"), tracks, "genre")
        .groupBy("user_id", "genre")
        .agg(F.sum(weighted("n")).alias("plays"))
    )


def night_stats_of(activity: DataFrame) -> DataFrame:
    """Per user: night plays and all plays of the raw log."""
    return activity.groupBy("user_id").agg(
        F.sum("night_n").alias("night_play_count"), F.sum("n").alias("all_plays")
    )


def song_stats_of(activity: DataFrame) -> DataFrame:
    """Per song id: mean duration (NULL durations skipped) and play count."""
    return activity.groupBy("song_id").agg(
        F.try_divide(F.sum("duration_sum"), F.sum("duration_n").cast("double")).alias(
            "avg_duration_sec"
        ),
        F.sum("n").alias("play_count"),
    )


def night_profile_of(activity: DataFrame) -> DataFrame:
    """Per non-null user with a valid play: valid plays, night plays and night share."""
    return (
        activity.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("valid_n").alias("total_play_count"),
            F.sum("night_n").alias("night_play_count"),
        )
        .where(F.col("total_play_count") > 0)
        .select(
            "user_id",
            "total_play_count",
            "night_play_count",
            ratio_or_zero("night_play_count", "total_play_count").alias("night_play_proportion"),
        )
    )


def listener_profile_of(activity: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per user, in one chain of aggregates over the activity counts: favourite
    ``genre`` and its ``plays``, enriched ``total``, and the raw ``all_plays``,
    ``valid_plays`` and ``night_plays``.

    The counts meet the catalog once; genre counts are weighted by catalog
    copies and the raw totals by the one primary catalog row of each song
    (an unknown song counts once), so both come out of the same shuffles.
    """
    joined = activity.join(copies_with_primary(tracks, "genre"), "song_id", "left").select(
        "user_id",
        "genre",
        "n",
        "valid_n",
        "night_n",
        F.coalesce("copies", F.lit(1).cast("bigint")).alias("copies"),
        F.coalesce("primary", F.lit(1).cast("bigint")).alias("primary"),
    )
    per_genre = joined.groupBy("user_id", "genre").agg(
        F.sum(F.col("n") * F.col("copies")).alias("plays"),
        F.sum(F.col("n") * F.col("primary")).alias("raw_n"),
        F.sum(F.col("valid_n") * F.col("primary")).alias("raw_valid"),
        F.sum(F.col("night_n") * F.col("primary")).alias("raw_night"),
    )
    return per_genre.groupBy("user_id").agg(
        best_of("plays", "genre").alias("best"),
        F.sum("plays").alias("total"),
        F.sum("raw_n").alias("all_plays"),
        F.sum("raw_valid").alias("valid_plays"),
        F.sum("raw_night").alias("night_plays"),
    ).select(
        "user_id",
        F.col("best").getField("genre").alias("genre"),
        F.col("best").getField("plays").alias("plays"),
        "total",
        "all_plays",
        "valid_plays",
        "night_plays",
    )
