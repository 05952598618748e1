"""One row per listener combining activity, night listening, favourite genre and loyalty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import ratio, ratio_or_zero
from encore.params import DEFAULTS
from encore.operators.activity import listener_profile_of, play_activity


def user_listening_summary(
    listens: DataFrame,
    tracks: DataFrame,
    start: int = DEFAULTS.night_start,
    end: int = DEFAULTS.night_end,
) -> DataFrame:
    """Per non-null user: plays, valid plays, night plays and share, favourite
    genre with its plays, and loyalty (favourite plays / enriched plays).

    One scan of the log counts plays per (user, song) with their valid and
    night parts (:func:`encore.operators.activity.play_activity`), and one chain
    of aggregates over those counts and the catalog yields every column
    (:func:`encore.operators.activity.listener_profile_of`).
    """
    activity = play_activity(listens, start, end).where(F.col("user_id").isNotNull())
    profile = listener_profile_of(activity, tracks)
    return profile.select(
        "user_id",
        F.col("all_plays").alias("total_plays"),
        "valid_plays",
        "night_plays",
        ratio_or_zero("night_plays", "valid_plays").alias("night_share"),
        F.col("genre").alias("favorite_genre"),
        F.col("plays").alias("favorite_genre_plays"),
        ratio("plays", "total").alias("loyalty_score"),
    )
