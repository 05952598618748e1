"""Batch jobs that read inputs, compute several results and write each one."""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType
from pyspark.sql import functions as F

from encore.operators import (
    favorites_from_counts,
    loyal_users,
    loyalty_from_counts,
    loyalty_from_totals,
    loyalty_vs_night,
    night_count_histogram,
    night_owls_by_count,
    night_owls_by_proportion,
    night_profile_from_saved,
    proportions_from_stats,
    top_night_owls,
    with_play_hour,
    with_title_artist,
)
from encore.functions import ratio_or_zero
from encore.operators.activity import genre_counts_of, night_stats_of, play_activity, song_stats_of
from encore.operators.charts import spine
from encore.operators.prepare import timed_listens
from encore.operators.prepare import LISTEN_COLUMNS
from encore.params import DEFAULTS, AnalysisParams
from encore.sources import (
    conform_saved_favorites,
    conform_saved_loyalty,
    conform_saved_night,
    read_table,
    schemas,
    write_csv,
)

log = logging.getLogger(__name__)

# Result folders of the batch analysis, in the order they are written.
ANALYSIS_FOLDERS = (
    "user_favorite_genres",
    "avg_listen_time_per_song",
    "genre_loyalty_scores_all",
    "genre_loyalty_scores_above_0_8",
    "night_owl_users_by_count",
    "night_owl_users_by_proportion",
)


def analysis_results(
    genre_counts: DataFrame,
    stats: DataFrame,
    song_table: DataFrame,
    params: AnalysisParams = DEFAULTS,
) -> dict[str, DataFrame]:
    """The six analysis results from their three shared aggregates.

    ``genre_counts`` is per (user_id, genre) enriched plays, ``stats`` per user
    night and all plays (see :func:`encore.operators.night_stats`) and
    ``song_table`` the per-song statistics with title and artist.
    """
    loyalty = loyalty_from_counts(genre_counts)
    counts = stats.where(F.col("night_play_count") > 0).select("user_id", "night_play_count")
    return {
        "user_favorite_genres": favorites_from_counts(genre_counts).drop("total"),
        "avg_listen_time_per_song": song_table,
        "genre_loyalty_scores_all": loyalty,
        "genre_loyalty_scores_above_0_8": loyal_users(loyalty, params.loyalty_min),
        "night_owl_users_by_count": night_owls_by_count(counts, params.night_count_min),
        "night_owl_users_by_proportion": night_owls_by_proportion(
            proportions_from_stats(stats), params.night_share_min
        ),
    }


def write_results(spark: SparkSession, results: dict[str, DataFrame], out_root: str, label: str) -> DataFrame:
    """Write each result as a headered CSV folder under ``out_root``; return rows written.

    The results are independent, so their jobs are submitted concurrently and
    share the cluster's cores.  Each result is persisted while it is written
    and counted, so it is computed once; a lost executor only recomputes its
    lost blocks.
    """

    def write_one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_csv(kept, os.path.join(out_root, name))
            return name, kept.count()
        finally:
            kept.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, len(results))) as pool:
        written = list(pool.map(write_one, results.items()))
    return spark.createDataFrame(written, f"{label} string, rows bigint")


def analysis_report(
    spark: SparkSession,
    listens_path: str,
    tracks_path: str,
    out_root: str,
    params: AnalysisParams = DEFAULTS,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the whole batch analysis and write its six result folders under ``out_root``.

    Both inputs are opened with declared schemas before anything runs, so a
    missing input fails the job before any folder is written.  Each folder is
    replaced whole; an empty result still gets its header.  Returns one row per
    folder: ``folder`` and ``rows`` written.
    """
    listens = read_table(spark, listens_path, schemas.LISTENS, fmt)
    tracks = read_table(spark, tracks_path, schemas.TRACKS, fmt)
    # The log is scanned once: every result derives from its per (user, song) counts.
    activity = play_activity(listens, params.night_start, params.night_end).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        plays = activity.agg(F.sum("n")).first()[0] or 0
        print(f"Loaded {plays} plays and {tracks.count()} catalog rows.")
        song_table = with_title_artist(song_stats_of(activity), tracks).orderBy(
            F.desc("play_count"),
            F.asc_nulls_first("song_id"),
            F.asc_nulls_first("title"),
            F.asc_nulls_first("artist"),
        )
        results = analysis_results(
            genre_counts_of(activity, tracks), night_stats_of(activity), song_table, params
        )
        return write_results(spark, results, out_root, "folder")
    finally:
        activity.unpersist()


def chart_data_report(
    spark: SparkSession,
    listens_path: str,
    favorites: DataFrame,
    out_root: str,
    params: AnalysisParams = DEFAULTS,
    fmt: str = "parquet",
    loyalty: DataFrame | None = None,
) -> DataFrame:
    """Build and write the four chart-data tables; return rows written per chart.

    ``favorites`` is a saved favourite-genre table in any supported column
    naming (see :func:`encore.sources.conform_saved_favorites`); loyalty is
    rebuilt from it and the valid plays of the log, unless a saved loyalty
    table is given (any naming accepted by
    :func:`encore.sources.conform_saved_loyalty`), whose scores are then used.
    """
    listens = read_table(spark, listens_path, schemas.LISTENS, fmt)
    # One scan: valid plays per (user, hour) feed the hour histogram and the night profile.
    by_hour = (
        timed_listens(listens, params.night_start, params.night_end)
        .groupBy("user_id", "hour", "is_night")
        .agg(F.count("*").alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        hours = (
            spine(spark, "hour", 24, "int")
            .join(F.broadcast(by_hour.groupBy("hour").agg(F.sum("n").alias("listens"))), "hour", "left")
            .select("hour", F.coalesce("listens", F.lit(0).cast("bigint")).alias("listens"))
            .orderBy("hour")
        )
        profile = (
            by_hour.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(
                F.sum("n").alias("total_play_count"),
                F.sum(F.when(F.col("is_night"), F.col("n")).otherwise(F.lit(0))).alias("night_play_count"),
            )
            .select(
                "user_id",
                "total_play_count",
                "night_play_count",
                ratio_or_zero("night_play_count", "total_play_count").alias("night_play_proportion"),
            )
        )
        # Plays without a valid time are those missing from the hourly counts.
        timed = by_hour.agg(F.sum("n")).first()[0] or 0
        bad = listens.count() - timed
        if bad:
            log.warning("%d plays have a missing or unparsable timestamp", bad)
            print(f"Warning: {bad} plays have a missing or unparsable timestamp.")
        # Valid plays per user are the profile's totals; no second pass over the log.
        if loyalty is None:
            totals = profile.select("user_id", F.col("total_play_count").alias("valid_total"))
            loyalty = loyalty_from_totals(conform_saved_favorites(favorites), totals)
        else:
            loyalty = conform_saved_loyalty(loyalty)
        charts = {
            "hour_of_day_histogram": hours,
            "night_play_count_histogram": night_count_histogram(profile),
            f"top_{params.top_night_owls}_night_owls": top_night_owls(
                profile, params.top_night_owls
            ),
            "loyalty_vs_night_scatter": loyalty_vs_night(loyalty, profile),
        }
        return write_results(spark, charts, out_root, "chart")
    finally:
        by_hour.unpersist()


def chart_data_from_saved(spark: SparkSession, loyalty: DataFrame, night: DataFrame, out_root: str) -> DataFrame:
    """Write the chart tables that saved results suffice for; returns the scatter as written.

    ``loyalty`` and ``night`` are saved loyalty and night tables in any naming accepted by
    :func:`encore.sources.conform_saved_loyalty` and
    :func:`encore.sources.conform_saved_night`.  Each table is replaced whole.  There is no
    hourly chart, as saved results hold no play times.
    """
    scores = conform_saved_loyalty(loyalty)
    scores = scores.withColumn("loyalty_score", F.nanvl("loyalty_score", F.lit(0.0)))
    profile = night_profile_from_saved(conform_saved_night(night))
    scatter = loyalty_vs_night(scores, profile)
    charts = {
        "loyalty_vs_night_scatter": scatter,
        "night_play_count_histogram": night_count_histogram(profile),
        f"top_{DEFAULTS.top_night_owls}_night_owls": top_night_owls(profile),
    }
    write_results(spark, charts, out_root, "chart")
    log.warning("no hourly chart: saved results hold no play times")
    print("Skipped the hourly chart: saved results hold no play times.")
    return read_table(spark, os.path.join(out_root, "loyalty_vs_night_scatter"), scatter.schema, "csv")


def clean_listens(
    spark: SparkSession,
    listens_path: str,
    out_root: str,
    params: AnalysisParams = DEFAULTS,
    fmt: str = "parquet",
) -> DataFrame:
    """Ingest the raw log: keep plays with a valid time, quarantine the rest.

    The log is read once and written once, as Parquet under
    ``<out_root>/checked`` split by validity (``valid=true`` and
    ``valid=false``); :func:`read_valid_listens` and :func:`read_quarantine`
    read the two sides.  Logs the quarantined count and returns the written
    valid plays: columns unchanged plus ts, hour and is_night.
    """
    listens = read_table(spark, listens_path, schemas.LISTENS, fmt)
    checked = with_play_hour(listens, params.night_start, params.night_end).withColumn(
        "valid", F.col("ts").isNotNull()
    )
    checked.write.mode("overwrite").partitionBy("valid").parquet(os.path.join(out_root, "checked"))
    quarantined = read_quarantine(spark, out_root).count()
    log.warning("quarantined %d plays without a valid time", quarantined)
    print(f"Quarantined {quarantined} plays without a valid time.")
    return read_valid_listens(spark, out_root)


def _checked_side(spark: SparkSession, out_root: str, valid: bool) -> DataFrame:
    stored = StructType(schemas.VALID_LISTENS.fields + [StructField("valid", BooleanType(), True)])
    path = os.path.join(out_root, "checked")
    try:
        return spark.read.schema(stored).parquet(path).where(F.col("valid") == F.lit(valid))
    except AnalysisException:
        return spark.createDataFrame([], stored)


def read_valid_listens(spark: SparkSession, out_root: str) -> DataFrame:
    """Valid plays written by :func:`clean_listens` under ``out_root``."""
    return _checked_side(spark, out_root, True).drop("valid")


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Plays without a valid time written by :func:`clean_listens`, unchanged."""
    return _checked_side(spark, out_root, False).select(*LISTEN_COLUMNS)
