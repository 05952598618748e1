"""Declared schemas of the input tables and of the written results."""

from __future__ import annotations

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


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw play log: one row per delivered play; identical rows are separate plays.
LISTENS = _schema(
    ("user_id", StringType()),
    ("song_id", StringType()),
    ("timestamp", StringType()),
    ("duration_sec", IntegerType()),
    ("received_at", TimestampNTZType()),
)

# Song catalog; song_id may repeat.
TRACKS = _schema(
    ("song_id", StringType()),
    ("title", StringType()),
    ("artist", StringType()),
    ("genre", StringType()),
    ("mood", StringType()),
)

# Favourite-genre table saved by an earlier run, with variant column names.
FAV_GENRE_SAVED = _schema(
    ("user", StringType()),
    ("genre", StringType()),
    ("play_count", LongType()),
)

# Night table saved by an earlier run, with the count stored as loose text.
NIGHT_OWL_SAVED = _schema(
    ("user_id", StringType()),
    ("night_plays", StringType()),
    ("total_play_count", LongType()),
    ("night_play_proportion", DoubleType()),
)

# Log of numbered plays: one row per delivery, play_id being the same in all of a play's.
PLAY_DELIVERIES = StructType([StructField("play_id", LongType(), True), *LISTENS.fields])

# Loyalty table saved by an earlier run, with variant column names.
LOYALTY_SAVED = _schema(
    ("user_id", StringType()),
    ("favourite", StringType()),
    ("genre_loyalty", DoubleType()),
)

INPUTS = {
    "listens": LISTENS,
    "tracks": TRACKS,
    "fav_genre_saved": FAV_GENRE_SAVED,
    "night_owl_saved": NIGHT_OWL_SAVED,
    "play_deliveries": PLAY_DELIVERIES,
    "loyalty_saved": LOYALTY_SAVED,
}

# Results written by the batch analysis; readers of the output folders rely on
# these names and this column order.
USER_FAVORITE_GENRES = _schema(
    ("user_id", StringType()), ("genre", StringType()), ("plays", LongType())
)
AVG_LISTEN_TIME_PER_SONG = _schema(
    ("song_id", StringType()),
    ("title", StringType()),
    ("artist", StringType()),
    ("avg_duration_sec", DoubleType()),
    ("play_count", LongType()),
)
GENRE_LOYALTY_SCORES = _schema(
    ("user_id", StringType()),
    ("top_genre", StringType()),
    ("top_genre_plays", LongType()),
    ("total_plays", LongType()),
    ("loyalty_score", DoubleType()),
)
NIGHT_OWLS_BY_COUNT = _schema(("user_id", StringType()), ("night_play_count", LongType()))
NIGHT_OWLS_BY_PROPORTION = _schema(
    ("user_id", StringType()),
    ("night_play_count", LongType()),
    ("total_play_count", LongType()),
    ("night_play_proportion", DoubleType()),
)
USER_NIGHT_PROFILE = _schema(
    ("user_id", StringType()),
    ("total_play_count", LongType()),
    ("night_play_count", LongType()),
    ("night_play_proportion", DoubleType()),
)
VALID_LISTENS = StructType(
    LISTENS.fields
    + [
        StructField("ts", TimestampNTZType(), True),
        StructField("hour", IntegerType(), True),
        StructField("is_night", BooleanType(), True),
    ]
)
