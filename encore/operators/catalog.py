"""Joining plays, and counts of plays, to the catalog; catalog checks."""

from __future__ import annotations

from unicodedata import category, normalize

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.functions import best_of


# Plays of one song that a join partition should hold at most.
PLAYS_PER_TASK = 2_000_000


def join_catalog(
    plays: DataFrame, catalog: DataFrame, how: str = "left", plays_per_task: int = PLAYS_PER_TASK, key: str = "song_id"
) -> DataFrame:
    """Join single plays to ``catalog`` by ``key``, spread evenly whatever is played most.

    A song with more than ``plays_per_task`` plays gets a salt for each ``plays_per_task`` of
    them. Its plays are dealt to the salts in turn, and its catalog rows are repeated once per
    salt. So no task meets more of one song's plays than that, at any size of the log. Plays
    without a song id match nothing and are spread freely.

    The songs that need salts are broadcast: there is at most one of them for every
    ``plays_per_task`` plays. They are looked for only in a log with more plays than that, which
    is counted when this function is called. ``plays`` should come in the same order at every
    attempt, as rows from files do.
    """
    salts = F.lit(1)
    if plays.count() > plays_per_task:
        counts = plays.where(F.col(key).isNotNull()).groupBy(key).agg(F.ceil(F.count("*") / plays_per_task).alias("salts"))
        hot = F.broadcast(counts.where(F.col("salts") > 1))
        plays, catalog = plays.join(hot, key, "left"), catalog.join(hot, key, "left")
        salts = F.coalesce("salts", F.lit(1))
    spread = F.when(F.col(key).isNull(), F.lit(1 << 20)).otherwise(salts)
    salted_plays = plays.withColumn("salt", F.pmod(F.monotonically_increasing_id(), spread)).drop("salts")
    salted_catalog = catalog.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), salts.cast("bigint") - 1))).drop("salts")
    return salted_plays.join(salted_catalog, [key, "salt"], how).drop("salt")


def catalog_copies(tracks: DataFrame, *attributes: str) -> DataFrame:
    """Catalog rows per ``(song_id, attributes...)`` as ``copies``.

    A song listed twice with the same attribute values weighs two plays per
    play, exactly as a row-level join would repeat it.
    """
    return tracks.groupBy("song_id", *attributes).agg(F.count("*").alias("copies"))


def copies_with_primary(tracks: DataFrame, attribute: str) -> DataFrame:
    """:func:`catalog_copies` of one attribute plus ``primary``: 1 on exactly one row per song.

    Joining per-song counts to these rows repeats each count once per distinct
    attribute value; weighting by ``copies`` counts enriched plays, while
    weighting by ``primary`` counts every play once.  The ranking runs on the
    aggregated rows, at most one per distinct value of the song, so a song
    listed many times never gathers its catalog rows in one task.
    """
    first = Window.partitionBy("song_id").orderBy(F.asc_nulls_first(attribute))
    return catalog_copies(tracks, attribute).withColumn(
        "primary", (F.row_number().over(first) == 1).cast("bigint")
    )


def partitioned_copies(tracks: DataFrame, *attributes: str, partitions: int | None = None) -> DataFrame:
    """:func:`catalog_copies` hash-partitioned by ``song_id`` and cached.

    For jobs that join the catalog again and again (every micro-batch of a
    stream): the catalog is read and aggregated once instead of per join.  It stays
    cached for as long as the session runs the stream; ``unpersist()`` releases
    it.
    """
    copies = catalog_copies(tracks, *attributes)
    spread = copies.repartition(partitions, "song_id") if partitions else copies.repartition("song_id")
    return spread.persist(StorageLevel.MEMORY_AND_DISK)


def bucketed_copies(
    tracks: DataFrame,
    table: str,
    *attributes: str,
    buckets: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """:func:`catalog_copies` saved as table ``table``, bucketed and sorted by ``song_id``.

    A join of anything on ``song_id`` with this table reads the catalog bucket
    by bucket without shuffling it; only the other side is shuffled.  Streams
    that join every micro-batch with the catalog use it so the catalog is not
    re-shuffled per micro-batch.  The table's files go to ``path`` when given,
    else to the session's warehouse; an existing table of that name is used as
    it is.  ``buckets`` defaults to the session's shuffle partitions.
    """
    spark = tracks.sparkSession
    if not spark.catalog.tableExists(table):
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # One task, and so one file, per bucket: every later join opens all of them.
        copies = catalog_copies(tracks, *attributes).repartition(count, "song_id")
        writer = copies.write.bucketBy(count, "song_id").sortBy("song_id")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
    return spark.table(table)


def with_copies(plays_by_song: DataFrame, copies: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Like :func:`with_catalog`, with catalog copies already computed (see :func:`partitioned_copies`)."""
    joined = plays_by_song.join(copies, "song_id", "left" if keep_unmatched else "inner")
    return joined.withColumn("copies", F.coalesce(F.col("copies"), F.lit(1).cast("bigint")))


def with_catalog(
    plays_by_song: DataFrame, tracks: DataFrame, *attributes: str, keep_unmatched: bool = True
) -> DataFrame:
    """Attach catalog attributes to plays already counted per song.

    ``plays_by_song`` holds counts keyed by ``song_id`` (and other keys).  The
    result adds the attributes and ``copies``: how many catalog rows with those
    attribute values the song has, 1 for an unmatched or NULL song id (whose
    attributes are NULL).  Multiplying a count by ``copies`` gives the count of
    enriched plays, so callers count plays *before* the join and the shuffle
    carries one row per key instead of one per play.  Catalyst broadcasts the
    catalog side only when its statistics fit the broadcast threshold, and
    otherwise sort-merges.
    """
    how = "left" if keep_unmatched else "inner"
    joined = plays_by_song.join(catalog_copies(tracks, *attributes), "song_id", how)
    return joined.withColumn("copies", F.coalesce(F.col("copies"), F.lit(1).cast("bigint")))


def weighted(count: str) -> Column:
    """``count`` scaled by the catalog multiplicity added by :func:`with_catalog`."""
    return F.col(count) * F.col("copies")


def orphan_song_plays(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Played song ids that match no catalog row, with plays and distinct listeners.

    Plays are counted per song first; only those per-song rows meet the
    catalog's ids in the anti join.
    """
    per_song = (
        listens.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )
    return per_song.join(tracks.select("song_id"), "song_id", "left_anti")


def duplicate_catalog_keys(tracks: DataFrame) -> DataFrame:
    """Song ids found on two or more catalog rows: how many rows, how many
    distinct non-null genres, and whether all rows are identical (NULLs equal)."""
    row = F.struct("title", "artist", "genre", "mood")
    return (
        tracks.groupBy("song_id")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.countDistinct("genre").alias("genres"),
            (F.countDistinct(row) == 1).alias("identical"),
        )
        .where(F.col("catalog_rows") > 1)
    )


@F.pandas_udf(StringType())
def label_key(labels: pd.Series) -> pd.Series:
    """What is left of a label without case, accents, full-width forms and all but letters and digits."""

    def key(label: str | None) -> str:
        plain = normalize("NFKD", normalize("NFKD", label or "").casefold())
        return "".join(c for c in plain if category(c)[0] in "LN")

    return labels.map(key)


def unified_catalog(tracks: DataFrame) -> DataFrame:
    """One row per song and one spelling per genre.

    Genre labels with the same :func:`label_key` are one genre, named by the spelling
    on the most distinct songs (ties to the greatest); a label without letter or digit
    counts as NULL.  Of several rows of a song, the greatest genre name, title, artist
    and mood are taken, each by itself, and NULL only when there is nothing else.

    Spark has no function to decompose Unicode text, so the keys come from Python,
    called once per distinct label rather than per song.
    """
    labels = (
        tracks.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.countDistinct("song_id").alias("songs"))
        .withColumn("key", label_key("genre"))
        .where(F.col("key") != "")
    )
    best = labels.groupBy("key").agg(best_of("songs", "genre").alias("best"))
    names = labels.join(best, "key").select("genre", F.col("best").getField("genre").alias("name"))
    return (
        tracks.join(names, "genre", "left")
        .groupBy("song_id")
        .agg(*(F.max(c).alias(c) for c in ("title", "artist")), F.max("name").alias("genre"), F.max("mood").alias("mood"))
    )
