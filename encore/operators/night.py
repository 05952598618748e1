"""Night-time listening: night plays, per-user counts and shares, saved-table repair.

A night play has a valid time whose wall-clock hour lies in the night window
(hours 0 to 4 by default, both inclusive).  Two per-user views exist on purpose:

* :func:`night_play_proportions` starts from night counts, so users without a
  night play are absent, and its denominator counts every play of the user,
  bad timestamps included;
* :func:`user_night_profile` starts from valid plays, so users with no night
  play get 0, and plays without a valid time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import lenient_count, ratio, ratio_or_zero
from encore.params import DEFAULTS
from encore.operators.activity import listener_profile_of, play_activity
from encore.operators.prepare import LISTEN_COLUMNS, timed_listens, with_play_hour


def night_plays(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Plays in the night window, columns unchanged plus ``ts`` and ``hour_of_day``."""
    return (
        timed_listens(listens, start, end)
        .where(F.col("is_night"))
        .select(*LISTEN_COLUMNS, "ts", F.col("hour").alias("hour_of_day"))
    )


def night_play_counts(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Night plays per user (a NULL user is one user); users without one are absent."""
    return (
        night_plays(listens, start, end)
        .groupBy("user_id")
        .agg(F.count("*").alias("night_play_count"))
    )


def night_owls_by_count(counts: DataFrame, minimum: int = DEFAULTS.night_count_min) -> DataFrame:
    """Night counts of at least ``minimum``, most first (ties by user id)."""
    return counts.where(F.col("night_play_count") >= minimum).orderBy(
        F.desc("night_play_count"), F.asc_nulls_first("user_id")
    )


def night_stats(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Per user: night plays and all plays, in one aggregate over the raw log."""
    return with_play_hour(listens, start, end).groupBy("user_id").agg(
        F.count_if(F.col("is_night")).alias("night_play_count"),
        F.count("*").alias("all_plays"),
    )


def proportions_from_stats(stats: DataFrame) -> DataFrame:
    """Night shares from :func:`night_stats` rows, for users with a night play.

    The NULL user keeps its night count but gets a NULL total and share.
    """
    total = F.when(F.col("user_id").isNotNull(), F.col("all_plays"))
    return stats.where(F.col("night_play_count") > 0).select(
        "user_id",
        "night_play_count",
        total.alias("total_play_count"),
        ratio("night_play_count", total).alias("night_play_proportion"),
    )


def night_play_proportions(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Night share of all plays for each user with a night play."""
    return proportions_from_stats(night_stats(listens, start, end))


def night_owls_by_proportion(
    proportions: DataFrame, minimum: float = DEFAULTS.night_share_min
) -> DataFrame:
    """Shares of at least ``minimum``, highest first (ties by user id); NULL never qualifies."""
    return proportions.where(F.col("night_play_proportion") >= minimum).orderBy(
        F.desc("night_play_proportion"), F.asc_nulls_first("user_id")
    )


def night_owls_both_rules(
    proportions: DataFrame,
    count_min: int = DEFAULTS.night_count_min,
    share_min: float = DEFAULTS.night_share_min,
) -> DataFrame:
    """Users meeting both the count rule and the share rule.

    Both rules read the same per-user night count, so one filter over the
    proportions replaces a join of the two owl lists.
    """
    return proportions.where(
        (F.col("night_play_count") >= count_min) & (F.col("night_play_proportion") >= share_min)
    )


def user_night_profile(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """For every non-null user with a valid play: valid plays, night plays and night share."""
    return (
        timed_listens(listens, start, end)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_play_count"),
            F.count_if(F.col("is_night")).alias("night_play_count"),
        )
        .select(
            "user_id",
            "total_play_count",
            "night_play_count",
            ratio_or_zero("night_play_count", "total_play_count").alias("night_play_proportion"),
        )
    )


def night_profile_from_saved(saved: DataFrame) -> DataFrame:
    """Repair a saved night table with columns ``user_id, night_plays,
    total_play_count, night_play_proportion``.

    The count is read leniently (see :func:`encore.functions.lenient_count`).  A
    saved share is kept; a missing one becomes count / total when the total is
    above 0, else 0.0.
    """
    count = lenient_count("night_plays")
    share = F.coalesce(
        F.col("night_play_proportion"), ratio_or_zero(count, F.col("total_play_count"))
    )
    return saved.select(
        "user_id", count.alias("night_play_count"), share.alias("night_play_proportion")
    )


def night_owl_favorite_genres_of(
    listens: DataFrame,
    tracks: DataFrame,
    minimum: int = DEFAULTS.night_count_min,
    start: int = DEFAULTS.night_start,
    end: int = DEFAULTS.night_end,
) -> DataFrame:
    """:func:`night_owl_favorite_genres` of the log, with favourites and night
    counts from one chain of aggregates over one scan."""
    profile = listener_profile_of(play_activity(listens, start, end), tracks)
    owls = profile.where(F.col("user_id").isNotNull() & (F.col("night_plays") >= minimum))
    return owls.groupBy("genre").agg(F.count("*").alias("night_owls"))


def night_owl_favorite_genres(
    counts: DataFrame, favorites: DataFrame, minimum: int = DEFAULTS.night_count_min
) -> DataFrame:
    """Night owls (non-null users with at least ``minimum`` night plays) per favourite genre."""
    owls = counts.where(
        F.col("user_id").isNotNull() & (F.col("night_play_count") >= minimum)
    ).select("user_id")
    return (
        favorites.join(owls, "user_id", "left_semi")
        .groupBy("genre")
        .agg(F.count("*").alias("night_owls"))
    )
