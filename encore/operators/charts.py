"""Tables behind the charts: histograms, top lists, scatter points and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import ratio, tenth_bucket
from encore.operators.activity import listener_profile_of, play_activity
from encore.params import DEFAULTS
from encore.operators.prepare import timed_listens

# Unit bins always run at least from 0 to this count, so short histograms keep
# a stable axis.
MIN_TOP_BIN = 13
# Rows per partition of a generated bin spine.
SPINE_ROWS_PER_PARTITION = 4_000_000


def spine(spark, name: str, size: int, dtype: str) -> DataFrame:
    """Integers ``0..size-1`` as column ``name``, spread over enough partitions."""
    parts = max(1, -(-size // SPINE_ROWS_PER_PARTITION))
    return spark.range(0, size, 1, parts).select(F.col("id").cast(dtype).alias(name))


def hourly_histogram(listens: DataFrame) -> DataFrame:
    """Plays with a valid time per hour of day; always 24 rows, zero-filled."""
    counts = timed_listens(listens).groupBy("hour").agg(F.count("*").alias("listens"))
    hours = spine(listens.sparkSession, "hour", 24, "int")
    # Both sides hold at most 24 rows, so broadcasting the counts is bounded.
    return (
        hours.join(F.broadcast(counts), "hour", "left")
        .select("hour", F.coalesce("listens", F.lit(0).cast("bigint")).alias("listens"))
        .orderBy("hour")
    )


def unit_histogram(values: DataFrame, column: str, label: str = "users") -> DataFrame:
    """Rows per integer value of ``column``, in unit bins from 0 to max(13, largest value).

    Empty bins give 0.  The counts per value (at most one row per distinct
    value) are computed first and, when the session has a checkpoint folder,
    checkpointed there, so the input is aggregated once; the largest value is
    read from them and the bins are generated across partitions, since their
    number grows with the largest count.
    """
    counts = values.groupBy(F.col(column).cast("bigint").alias(column)).agg(
        F.count("*").alias(label)
    )
    if values.sparkSession.sparkContext.getCheckpointDir():
        counts = counts.checkpoint()
    largest = counts.agg(F.max(column)).first()[0]
    top = max(MIN_TOP_BIN, int(largest) if largest is not None else 0)
    bins = spine(values.sparkSession, column, top + 1, "bigint")
    return (
        bins.join(counts, column, "left")
        .select(column, F.coalesce(label, F.lit(0).cast("bigint")).alias(label))
        .orderBy(column)
    )


def night_count_histogram(profile: DataFrame) -> DataFrame:
    """Users per night-play count, unit bins from 0 including empty ones."""
    return unit_histogram(profile.select("night_play_count"), "night_play_count")


def tenth_histogram(rows: DataFrame, numerator: str, denominator: str) -> DataFrame:
    """Rows per tenth (bucket 0..9) of ``numerator / denominator``, exact; 10 rows."""
    counts = rows.groupBy(tenth_bucket(numerator, denominator).alias("bucket")).agg(
        F.count("*").alias("users")
    )
    buckets = spine(rows.sparkSession, "bucket", 10, "int")
    return (
        buckets.join(F.broadcast(counts), "bucket", "left")
        .select("bucket", F.coalesce("users", F.lit(0).cast("bigint")).alias("users"))
        .orderBy("bucket")
    )


def loyalty_score_histogram(scores: DataFrame) -> DataFrame:
    """Users per tenth of the loyalty score, over rows with a non-null score."""
    return tenth_histogram(
        scores.where(F.col("loyalty_score").isNotNull()), "top_genre_plays", "total_plays"
    )


def night_share_histogram(profile: DataFrame) -> DataFrame:
    """Users per tenth of the night share of the night profile."""
    return tenth_histogram(profile, "night_play_count", "total_play_count")


def top_by_count(rows: DataFrame, column: str, n: int = DEFAULTS.top_night_owls) -> DataFrame:
    """The ``n`` rows with the largest ``column``, ties by user id ascending."""
    return rows.orderBy(F.desc(column), F.asc_nulls_first("user_id")).limit(n)


def top_night_owls(profile: DataFrame, n: int = DEFAULTS.top_night_owls) -> DataFrame:
    """The ``n`` users with the most night plays; no minimum applies."""
    return top_by_count(profile, "night_play_count", n)


def loyalty_vs_night(scores: DataFrame, profile: DataFrame) -> DataFrame:
    """One point per loyalty row: loyalty score and night share, missing values as 0.0."""
    shares = profile.select("user_id", F.col("night_play_proportion").alias("share"))
    return scores.join(shares, "user_id", "left").select(
        "user_id",
        F.coalesce("loyalty_score", F.lit(0.0)).alias("loyalty_score"),
        F.coalesce("share", F.lit(0.0)).alias("night_play_proportion"),
    )


def loyalty_vs_night_of(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """:func:`loyalty_vs_night` of the genre loyalty scores and the night profile of
    the log, computed together from one scan (see
    :func:`encore.operators.activity.listener_profile_of`)."""
    profile = listener_profile_of(play_activity(listens), tracks)
    total = F.when(F.col("user_id").isNotNull(), F.col("total"))
    share = F.when(
        F.col("user_id").isNotNull() & (F.col("valid_plays") > 0),
        F.col("night_plays").cast("double") / F.col("valid_plays").cast("double"),
    )
    return profile.select(
        "user_id",
        F.coalesce(ratio("plays", total), F.lit(0.0)).alias("loyalty_score"),
        F.coalesce(share, F.lit(0.0)).alias("night_play_proportion"),
    )


def user_hour_profile(listens: DataFrame) -> DataFrame:
    """Valid plays per non-null user and hour of day; empty hours are absent."""
    return (
        timed_listens(listens)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "hour")
        .agg(F.count("*").alias("plays"))
    )


def daily_listening_counts(
    listens: DataFrame, start: int = DEFAULTS.night_start, end: int = DEFAULTS.night_end
) -> DataFrame:
    """Per calendar day of a valid play time: plays, distinct listeners and night plays."""
    return (
        timed_listens(listens, start, end)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("plays"),
            F.countDistinct("user_id").alias("listeners"),
            F.count_if(F.col("is_night")).alias("night_plays"),
        )
    )
