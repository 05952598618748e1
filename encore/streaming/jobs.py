"""Streaming versions of the analyses, kept current as plays arrive.

Plays arrive as Parquet files in a landing folder, read with
:func:`read_play_stream` in arrival order.  Each ``start_*`` function starts a
Structured Streaming query and returns it; each ``read_*`` function reads the
table the query maintains.  Exactly-once results rest on two things:

* the query's checkpoint records which files each micro-batch read, and the
  running counts live in Spark's state store, versioned per micro-batch;
* every write of a micro-batch goes to a new folder and is then recorded in a
  commit log; readers see the last committed attempt of each batch, so a batch
  replayed after a failure replaces its earlier attempt and no file is deleted.

Counts with no row-level ordering (per user and genre, per song, per hour, ...)
are streaming aggregations in update mode; their changed rows are upserted into
a :class:`~encore.streaming.keyed_table.KeyedTable`.  Favourites and the
incremental report need more than one aggregate per key, and night-owl alerts
depend on the order of a user's plays, so their micro-batch handlers merge each
batch into keyed tables themselves.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from encore.functions import best_of
from encore.operators import with_title_artist
from encore.operators.catalog import bucketed_copies, partitioned_copies, with_copies
from encore.operators.charts import spine
from encore.operators.prepare import LISTEN_COLUMNS, timed_listens, with_play_hour
from encore.params import DEFAULTS, AnalysisParams
from encore.plans.reports import analysis_results, write_results
from encore.sources import schemas
from encore.streaming.keyed_table import BATCH, KeyedTable, read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


GENRE_COUNTS = _schema(("user_id", StringType()), ("genre", StringType()), ("plays", LongType()))
FAVORITES = _schema(
    ("user_id", StringType()), ("genre", StringType()), ("plays", LongType()), ("total", LongType())
)
NIGHT_COUNTS = _schema(("user_id", StringType()), ("night_play_count", LongType()))
NIGHT_PROFILE = _schema(
    ("user_id", StringType()), ("total_play_count", LongType()), ("night_play_count", LongType())
)
SONG_SUMS = _schema(
    ("song_id", StringType()),
    ("play_count", LongType()),
    ("duration_sum", DoubleType()),
    ("duration_n", LongType()),
)
HOUR_WINDOWS = _schema(("window_start", TimestampNTZType()), ("plays", LongType()))
HOURS = _schema(("hour", IntegerType()), ("listens", LongType()))
NIGHT_STATS = _schema(
    ("user_id", StringType()), ("night_play_count", LongType()), ("all_plays", LongType())
)
ALERTS = _schema(("user_id", StringType()), ("alert_at", TimestampNTZType()))
CLEAN = StructType(
    schemas.LISTENS.fields
    + [StructField("ts", TimestampNTZType(), True), StructField("hour", IntegerType(), True)]
)


def read_play_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Plays arriving as Parquet files in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(schemas.LISTENS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict, mode: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _catalog_side(tracks: DataFrame, catalog_table: str | None) -> DataFrame:
    """Catalog copies per (song, genre) for repeated joins: a bucketed table when
    named, else cached once."""
    if catalog_table:
        return bucketed_copies(tracks, catalog_table, "genre")
    return partitioned_copies(tracks, "genre")


def _table(out_root: str, name: str, keys: list[str], schema: StructType) -> KeyedTable:
    return KeyedTable(os.path.join(out_root, name), keys, schema)


def _batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of the committed micro-batches under ``path``, without the batch id."""
    return read_batches(spark, path, schema).drop(BATCH)


# Ingest


def start_clean_listens(
    plays: DataFrame, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Append plays with a valid time to the valid table and the rest, unchanged,
    to the quarantine; no row lands in both and restarts add no copies.

    One Parquet file sink, partitioned by validity, writes both sides in a
    single pass; the sink's own log makes the output exactly-once.
    """
    checked = with_play_hour(plays).select(
        *LISTEN_COLUMNS, "ts", "hour", F.col("ts").isNotNull().alias("valid")
    )
    return (
        checked.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("valid")
        .option("path", os.path.join(out_root, "checked"))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _checked(spark: SparkSession, out_root: str, valid: bool) -> DataFrame:
    stored = StructType(CLEAN.fields + [StructField("valid", BooleanType(), True)])
    try:
        rows = spark.read.schema(stored).parquet(os.path.join(out_root, "checked"))
    except AnalysisException:
        return spark.createDataFrame([], stored)
    return rows.where(F.col("valid") == F.lit(valid))


def read_clean_listens(spark: SparkSession, out_root: str) -> DataFrame:
    """Valid plays written by :func:`start_clean_listens`."""
    return _checked(spark, out_root, True).drop("valid")


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Plays without a valid time written by :func:`start_clean_listens`, unchanged."""
    return _checked(spark, out_root, False).select(*LISTEN_COLUMNS)


# Genre taste


def start_genre_taste(
    plays: DataFrame,
    tracks: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    catalog_table: str | None = None,
) -> StreamingQuery:
    """Maintain per (user, genre) enriched play counts and each user's favourite genre.

    Each micro-batch meets the static catalog, aggregated to one row per song and
    genre (with ``catalog_table``, kept as a table bucketed by song id -- see
    :func:`encore.operators.catalog.bucketed_copies` -- so only the plays are
    shuffled; otherwise cached once).  Its counts are added to those stored before
    it, and the changed counts and one row per listener of the micro-batch are
    upserted.  All of it is joins and aggregates on rows of counts, so listeners
    cost no Python call each, and no state is held in memory between micro-batches.
    """
    copies = _catalog_side(tracks, catalog_table)
    counts_table = _table(out_root, "user_genre_counts", ["user_id", "genre"], GENRE_COUNTS)
    favorites_table = _table(out_root, "favorites", ["user_id"], FAVORITES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = with_copies(batch, copies).groupBy("user_id", "genre").agg(F.sum("copies").alias("plays"))
        counts = counts_table.add(added, batch_id)
        # The favourite, being text, is found by sorting; user ids, much alike at the start, are slow
        # to compare, so a hash of them is sorted first.
        listeners = counts.groupBy(F.xxhash64("user_id"), "user_id").agg(
            best_of("plays", "genre").alias("best"), F.sum("plays").alias("total"), F.max("changed").alias("changed")
        )
        favorites_table.upsert(listeners.where("changed").select("user_id", "best.genre", "best.plays", "total"), batch_id)
        counts.unpersist()

    return _start(plays.select("user_id", "song_id"), handle, checkpoint, trigger, "append")


def read_user_genre_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return _table(out_root, "user_genre_counts", ["user_id", "genre"], GENRE_COUNTS).read(spark)


def read_favorite_genres(spark: SparkSession, out_root: str) -> DataFrame:
    return (
        _table(out_root, "favorites", ["user_id"], FAVORITES)
        .read(spark)
        .select("user_id", "genre", "plays")
    )


def read_genre_loyalty_scores(spark: SparkSession, out_root: str) -> DataFrame:
    fav = _table(out_root, "favorites", ["user_id"], FAVORITES).read(spark)
    total = F.when(F.col("user_id").isNotNull(), F.col("total"))
    return fav.select(
        "user_id",
        F.col("genre").alias("top_genre"),
        F.col("plays").alias("top_genre_plays"),
        total.alias("total_plays"),
        F.try_divide(F.col("plays").cast("double"), total.cast("double")).alias("loyalty_score"),
    )


# Night listening


def start_night_play_counts(
    plays: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    params: AnalysisParams = DEFAULTS,
) -> StreamingQuery:
    """Running night plays per user (a NULL user is one user)."""
    counts = (
        timed_listens(plays, params.night_start, params.night_end)
        .where(F.col("is_night"))
        .groupBy("user_id")
        .agg(F.count("*").alias("night_play_count"))
    )
    table = _table(out_root, "night_play_counts", ["user_id"], NIGHT_COUNTS)
    return _start(counts, lambda b, i: table.upsert(b, i), checkpoint, trigger, "update")


def read_night_play_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return _table(out_root, "night_play_counts", ["user_id"], NIGHT_COUNTS).read(spark)


def start_user_night_profile(
    plays: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    params: AnalysisParams = DEFAULTS,
) -> StreamingQuery:
    """Running valid plays and night plays per non-null user."""
    profile = (
        timed_listens(plays, params.night_start, params.night_end)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_play_count"),
            F.count_if(F.col("is_night")).alias("night_play_count"),
        )
    )
    table = _table(out_root, "user_night_profile", ["user_id"], NIGHT_PROFILE)
    return _start(profile, lambda b, i: table.upsert(b, i), checkpoint, trigger, "update")


def read_user_night_profile(spark: SparkSession, out_root: str) -> DataFrame:
    rows = _table(out_root, "user_night_profile", ["user_id"], NIGHT_PROFILE).read(spark)
    return rows.withColumn(
        "night_play_proportion",
        F.col("night_play_count").cast("double") / F.col("total_play_count").cast("double"),
    )


def start_night_owl_alerts(
    plays: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    params: AnalysisParams = DEFAULTS,
) -> StreamingQuery:
    """Append one alert per non-null user when their night plays reach the minimum.

    Plays arrive in ``received_at`` order.  The alert time is the ``received_at`` of the
    play that reaches the minimum, so of each micro-batch only a user's earliest night
    plays matter, at most as many as the minimum; the rest are dropped before the shuffle.
    A keyed table holds how many a user has had, up to the alert.  Alerts go to a batch
    log, in which a replayed micro-batch replaces its earlier attempt.
    """
    minimum = params.night_count_min
    night = (
        timed_listens(plays, params.night_start, params.night_end)
        .where(F.col("is_night") & F.col("user_id").isNotNull())
        .select("user_id", "received_at")
    )
    seen_table = _table(out_root, "night_plays_seen", ["user_id"], NIGHT_COUNTS)
    earliest = Window.partitionBy("user_id").orderBy("received_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.withColumn("place", F.row_number().over(earliest)).where(F.col("place") <= minimum)
        times = first.groupBy("user_id").agg(F.sort_array(F.collect_list("received_at")).alias("times"))
        seen = F.coalesce("night_play_count", F.lit(0).cast("bigint"))
        waiting = (
            times.join(seen_table.read(batch.sparkSession, before=batch_id), "user_id", "left")
            .withColumn("seen", seen)
            .where(F.col("seen") < minimum)
            .select(
                "user_id",
                (F.col("seen") + F.size("times")).alias("night_play_count"),
                F.get("times", (minimum - 1 - F.col("seen")).cast("int")).alias("alert_at"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        seen_table.upsert(waiting, batch_id)
        alerts = waiting.where(F.col("night_play_count") >= minimum).select("user_id", "alert_at")
        write_batch(alerts, os.path.join(out_root, "night_owl_alerts"), batch_id)
        waiting.unpersist()

    return _start(night, handle, checkpoint, trigger, "append")


def read_night_owl_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """Alerts written by :func:`start_night_owl_alerts`."""
    return _batches(spark, os.path.join(out_root, "night_owl_alerts"), ALERTS)


# Songs and hours


def start_song_stats(
    plays: DataFrame, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Running play count and duration sum and count per song id (NULL is one song)."""
    sums = plays.groupBy("song_id").agg(
        F.count("*").alias("play_count"),
        F.sum(F.col("duration_sec").cast("double")).alias("duration_sum"),
        F.count("duration_sec").alias("duration_n"),
    )
    table = _table(out_root, "song_sums", ["song_id"], SONG_SUMS)
    return _start(sums, lambda b, i: table.upsert(b, i), checkpoint, trigger, "update")


def read_song_stats(spark: SparkSession, out_root: str, tracks: DataFrame) -> DataFrame:
    """Mean listen time and play count per song, with title and artist."""
    sums = _table(out_root, "song_sums", ["song_id"], SONG_SUMS).read(spark)
    stats = sums.select(
        "song_id",
        F.try_divide(F.col("duration_sum"), F.col("duration_n").cast("double")).alias(
            "avg_duration_sec"
        ),
        "play_count",
    )
    return with_title_artist(stats, tracks)


def start_hourly_window_counts(
    plays: DataFrame, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Running plays per clock hour of the play time.

    There is no watermark: a play counts in its own hour however late it
    arrives.  The state holds one row per hour of play time, 24 per day.
    """
    # A tumbling window over the zone-less play time keeps wall-clock hours as
    # written in any session time zone (unlike truncating through a zoned type).
    windows = (
        timed_listens(plays)
        .groupBy(F.window("ts", "1 hour").getField("start").alias("window_start"))
        .agg(F.count("*").alias("plays"))
    )
    table = _table(out_root, "hourly_windows", ["window_start"], HOUR_WINDOWS)
    return _start(windows, lambda b, i: table.upsert(b, i), checkpoint, trigger, "update")


def read_hourly_window_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return _table(out_root, "hourly_windows", ["window_start"], HOUR_WINDOWS).read(spark)


def start_hourly_histogram(
    plays: DataFrame, out_root: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Running plays per hour of day; the state holds at most 24 rows."""
    hours = timed_listens(plays).groupBy("hour").agg(F.count("*").alias("listens"))
    table = _table(out_root, "hourly_histogram", ["hour"], HOURS)
    return _start(hours, lambda b, i: table.upsert(b, i), checkpoint, trigger, "update")


def read_hourly_histogram(spark: SparkSession, out_root: str) -> DataFrame:
    counts = _table(out_root, "hourly_histogram", ["hour"], HOURS).read(spark)
    return (
        spine(spark, "hour", 24, "int")
        .join(F.broadcast(counts), "hour", "left")
        .select("hour", F.coalesce("listens", F.lit(0).cast("bigint")).alias("listens"))
        .orderBy("hour")
    )


# Incremental batch report


def start_incremental_report(
    plays: DataFrame,
    tracks: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    params: AnalysisParams = DEFAULTS,
    catalog_table: str | None = None,
) -> StreamingQuery:
    """Keep the six analysis folders current as batches of plays arrive.

    Three aggregate tables -- per (user, genre) enriched plays, per song play
    and duration sums, per user night and all plays -- absorb each batch by
    adding the batch's own aggregates to the touched keys.  The six folders
    under ``<out_root>/results`` are then rewritten from the aggregates, never
    from the raw plays received so far.
    """
    copies = _catalog_side(tracks, catalog_table)
    genre_table = _table(out_root, "agg_user_genre", ["user_id", "genre"], GENRE_COUNTS)
    song_table = _table(out_root, "agg_song", ["song_id"], SONG_SUMS)
    night_table = _table(out_root, "agg_user_night", ["user_id"], NIGHT_STATS)
    results_root = os.path.join(out_root, "results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = with_play_hour(batch, params.night_start, params.night_end)
        rows = rows.select("user_id", "song_id", "duration_sec", "is_night").persist(StorageLevel.MEMORY_AND_DISK)
        genre_delta = with_copies(rows.select("user_id", "song_id"), copies).groupBy("user_id", "genre").agg(F.sum("copies").alias("plays"))
        song_delta = rows.groupBy("song_id").agg(
            F.count("*").alias("play_count"),
            F.sum(F.col("duration_sec").cast("double")).alias("duration_sum"),
            F.count("duration_sec").alias("duration_n"),
        )
        night_delta = rows.groupBy("user_id").agg(
            F.count_if(F.col("is_night")).alias("night_play_count"),
            F.count("*").alias("all_plays"),
        )
        # Each aggregate is merged once per batch and shared by the results derived from it.
        current = [
            table.add(delta, batch_id)
            for table, delta in ((genre_table, genre_delta), (song_table, song_delta), (night_table, night_delta))
        ]
        rows.unpersist()
        try:
            results = results_from_aggregates(*[t.drop("changed") for t in current], tracks, params)
            write_results(spark, results, results_root, "folder")
        finally:
            for table in current:
                table.unpersist()

    return _start(plays, handle, checkpoint, trigger, "append")


def incremental_results(
    spark: SparkSession, out_root: str, tracks: DataFrame, params: AnalysisParams = DEFAULTS
) -> dict[str, DataFrame]:
    """The six analysis results computed from the maintained aggregates."""
    return results_from_aggregates(
        _table(out_root, "agg_user_genre", ["user_id", "genre"], GENRE_COUNTS).read(spark),
        _table(out_root, "agg_song", ["song_id"], SONG_SUMS).read(spark),
        _table(out_root, "agg_user_night", ["user_id"], NIGHT_STATS).read(spark),
        tracks,
        params,
    )


def results_from_aggregates(
    genre_counts: DataFrame,
    sums: DataFrame,
    stats: DataFrame,
    tracks: DataFrame,
    params: AnalysisParams = DEFAULTS,
) -> dict[str, DataFrame]:
    """The six analysis results from per (user, genre) counts, per-song sums and per-user night stats."""
    song_stats = sums.select(
        "song_id",
        F.try_divide(F.col("duration_sum"), F.col("duration_n").cast("double")).alias(
            "avg_duration_sec"
        ),
        "play_count",
    )
    song_table = with_title_artist(song_stats, tracks).orderBy(
        F.desc("play_count"),
        F.asc_nulls_first("song_id"),
        F.asc_nulls_first("title"),
        F.asc_nulls_first("artist"),
    )
    return analysis_results(genre_counts, stats, song_table, params)


__all__ = [
    "AVAILABLE_NOW",
    "incremental_results",
    "read_clean_listens",
    "read_favorite_genres",
    "read_genre_loyalty_scores",
    "read_hourly_histogram",
    "read_hourly_window_counts",
    "read_night_owl_alerts",
    "read_night_play_counts",
    "read_play_stream",
    "read_quarantine",
    "read_song_stats",
    "read_user_genre_counts",
    "read_user_night_profile",
    "start_clean_listens",
    "start_genre_taste",
    "start_hourly_histogram",
    "start_hourly_window_counts",
    "start_incremental_report",
    "start_night_owl_alerts",
    "start_night_play_counts",
    "start_song_stats",
    "start_user_night_profile",
]
