"""Short previews of results, for a quick look at the console."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.params import DEFAULTS


def top_rows(result: DataFrame, order: list[Column], n: int = DEFAULTS.preview_rows) -> DataFrame:
    """The first ``n`` rows of ``result`` in ``order``; a top-k, not a full sort."""
    return result.orderBy(*order).limit(n)


def show_rows(preview: DataFrame, n: int = DEFAULTS.preview_rows) -> DataFrame:
    """Compute the few rows of ``preview`` once, print them untruncated and return them."""
    rows = preview.sparkSession.createDataFrame(preview.collect(), preview.schema)
    rows.show(n, truncate=False)
    return rows


def preview_favorite_genres(favorites: DataFrame, n: int = DEFAULTS.preview_rows) -> DataFrame:
    """The ``n`` favourite-genre rows with the smallest user id, NULL first."""
    return top_rows(favorites, [F.asc_nulls_first("user_id")], n)


def preview_top_songs(song_stats: DataFrame, n: int = DEFAULTS.preview_rows) -> DataFrame:
    """The ``n`` most played songs; ties by song id, title and artist, NULLs first."""
    return top_rows(
        song_stats,
        [
            F.desc("play_count"),
            F.asc_nulls_first("song_id"),
            F.asc_nulls_first("title"),
            F.asc_nulls_first("artist"),
        ],
        n,
    )


def preview_most_loyal(scores: DataFrame, n: int = DEFAULTS.preview_rows) -> DataFrame:
    """The ``n`` highest loyalty scores, NULL scores last, ties by user id."""
    return top_rows(scores, [F.desc_nulls_last("loyalty_score"), F.asc_nulls_first("user_id")], n)


def preview_night_owls_by_count(owls: DataFrame, n: int = DEFAULTS.preview_rows) -> DataFrame:
    """The ``n`` owls with most night plays, ties by user id with NULL first."""
    return top_rows(owls, [F.desc("night_play_count"), F.asc_nulls_first("user_id")], n)


def preview_night_owls_by_proportion(owls: DataFrame, n: int = DEFAULTS.preview_rows) -> DataFrame:
    """The ``n`` owls with the highest night share, ties by user id."""
    return top_rows(owls, [F.desc("night_play_proportion"), F.asc_nulls_first("user_id")], n)
