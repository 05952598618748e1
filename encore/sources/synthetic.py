"""Reproducible synthetic play logs and catalogs, generated by Spark at any size.

Every field of every row is drawn from a hash of ``(seed, field, row id)``, so the
same seed gives the same rows whatever the number of partitions or executors,
and generation runs in parallel from ``spark.range`` with nothing built on the
driver.  Draws are uniform and independent, with replacement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Label sets of generated catalogs.
GENRES = ("Pop", "Rock", "Jazz", "Classical", "Hip-Hop")
MOODS = ("Happy", "Sad", "Energetic", "Chill")

DEFAULT_START = dt.datetime(2025, 3, 1)
DEFAULT_END = dt.datetime(2025, 3, 28)


def _draw(seed: int, field: str, low: int, high: int) -> Column:
    """A uniform integer in ``low..high`` (inclusive) derived from the row id."""
    hashed = F.xxhash64(F.lit(int(seed)), F.lit(field), F.col("id"))
    return F.lit(low) + F.pmod(hashed, F.lit(high - low + 1))


def generate_plays(
    spark: SparkSession,
    n: int = 5000,
    users: int = 100,
    songs: int = 50,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` plays: uniform user ``user_1..user_<users>``, song ``song_1..song_<songs>``,
    time in ``start..end`` to the second (both inclusive, as ``yyyy-MM-dd HH:mm:ss``
    text) and duration 30..300 seconds."""
    span = int((end - start).total_seconds())
    offset = _draw(seed, "time", 0, span)
    origin = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    played = F.timestamp_add("SECOND", offset, origin)
    return spark.range(0, n, 1, partitions).select(
        F.concat(F.lit("user_"), _draw(seed, "user", 1, users).cast("string")).alias("user_id"),
        F.concat(F.lit("song_"), _draw(seed, "song", 1, songs).cast("string")).alias("song_id"),
        played.cast("string").alias("timestamp"),
        _draw(seed, "duration", 30, 300).cast("int").alias("duration_sec"),
    )


def generate_songs(
    spark: SparkSession,
    n: int = 50,
    artists: int = 20,
    genres: tuple[str, ...] = GENRES,
    moods: tuple[str, ...] = MOODS,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """One catalog row per song ``song_1..song_<n>``: title ``Title_<song_id>``, a uniform
    artist ``Artist_1..Artist_<artists>``, genre and mood."""
    song_id = F.concat(F.lit("song_"), (F.col("id") + 1).cast("string"))
    pick_genre = F.element_at(F.array(*[F.lit(g) for g in genres]), _draw(seed, "genre", 1, len(genres)).cast("int"))
    pick_mood = F.element_at(F.array(*[F.lit(m) for m in moods]), _draw(seed, "mood", 1, len(moods)).cast("int"))
    return spark.range(0, n, 1, partitions).select(
        song_id.alias("song_id"),
        F.concat(F.lit("Title_"), song_id).alias("title"),
        F.concat(F.lit("Artist_"), _draw(seed, "artist", 1, artists).cast("string")).alias("artist"),
        pick_genre.alias("genre"),
        pick_mood.alias("mood"),
    )
