"""Genre taste: per-user genre counts, favourites, loyalty and genre-level views.

Every analysis here counts enriched plays: each play paired with every catalog
row of its song.  Where the result is per user, plays meet the catalog one by one,
with hot songs spread over tasks (:func:`encore.operators.catalog.join_catalog`), and
are counted per user and genre or artist at once: few plays share both user and
song, so counting these first would only add a shuffle.  Where the result is per song
or hour, plays are counted first and the counts meet the catalog, weighted by how many
catalog rows share the song and attribute (:func:`encore.operators.catalog.with_catalog`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import best_of, ratio, ratio_or_zero
from encore.operators.catalog import catalog_copies, join_catalog, weighted, with_catalog
from encore.operators.prepare import timed_listens


# What a play needs for these analyses; the duration also spreads repeated plays.
PLAY = ("user_id", "song_id", "duration_sec")


def user_genre_counts(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Enriched plays per ``(user_id, genre)``; unknown songs fall under a NULL genre."""
    copies = F.coalesce("copies", F.lit(1).cast("bigint"))
    return (
        join_catalog(listens.select(*PLAY), catalog_copies(tracks, "genre"))
        .groupBy("user_id", "genre")
        .agg(F.sum(copies).alias("plays"))
    )


def favorites_from_counts(genre_counts: DataFrame) -> DataFrame:
    """Per user: favourite genre, its plays and the user's total enriched plays.

    Ties go to the greatest genre in code-point order and a NULL genre loses
    every tie.  One aggregate computes both the favourite and the total.
    """
    return genre_counts.groupBy("user_id").agg(
        best_of("plays", "genre").alias("best"),
        F.sum("plays").alias("total"),
    ).select(
        "user_id",
        F.col("best").getField("genre").alias("genre"),
        F.col("best").getField("plays").alias("plays"),
        "total",
    )


def user_favorite_genres(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each user's most-played genre and its enriched plays (a NULL user is one user)."""
    return favorites_from_counts(user_genre_counts(listens, tracks)).drop("total")


def loyalty_from_counts(genre_counts: DataFrame) -> DataFrame:
    """Loyalty scores from per-user genre counts.

    The NULL user keeps its favourite, but its total and score are NULL, as a
    join of totals on the user id would never match it.
    """
    fav = favorites_from_counts(genre_counts)
    total = F.when(F.col("user_id").isNotNull(), F.col("total"))
    return fav.select(
        "user_id",
        F.col("genre").alias("top_genre"),
        F.col("plays").alias("top_genre_plays"),
        total.alias("total_plays"),
        ratio(F.col("plays"), total).alias("loyalty_score"),
    )


def genre_loyalty_scores(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per user: favourite genre, its plays, all enriched plays and their ratio."""
    return loyalty_from_counts(user_genre_counts(listens, tracks))


def loyal_users(scores: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Loyalty rows whose score is strictly above ``threshold``; NULL never qualifies."""
    return scores.where(F.col("loyalty_score") > F.lit(threshold))


def loyalty_from_favorites(favorites: DataFrame, listens: DataFrame) -> DataFrame:
    """Rebuild loyalty from saved favourites (``user_id, genre, plays``) and valid plays.

    The total is the user's plays with a valid time (0 when none) and the score
    is 0.0 when that total is 0.  A stale saved count can push the score above 1;
    it is not clamped.
    """
    totals = (
        timed_listens(listens)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("valid_total"))
    )
    return loyalty_from_totals(favorites, totals)


def loyalty_from_totals(favorites: DataFrame, totals: DataFrame) -> DataFrame:
    """Rebuilt loyalty from saved favourites and per-user valid play totals
    (``user_id, valid_total``), as in :func:`loyalty_from_favorites`."""
    joined = favorites.join(totals, "user_id", "left")
    total = F.coalesce(F.col("valid_total"), F.lit(0).cast("bigint"))
    return joined.select(
        "user_id",
        F.col("genre").alias("top_genre"),
        F.col("plays").alias("top_genre_plays"),
        total.alias("total_plays"),
        ratio_or_zero(F.col("plays"), total).alias("loyalty_score"),
    )


def favorite_genre_distribution(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Listeners (non-null users) per favourite genre."""
    fav = user_favorite_genres(listens, tracks).where(F.col("user_id").isNotNull())
    return fav.groupBy("genre").agg(F.count("*").alias("users"))


def loyalty_by_top_genre(scores: DataFrame) -> DataFrame:
    """Users and mean loyalty score per favourite genre, over non-null scores."""
    return (
        scores.where(F.col("loyalty_score").isNotNull())
        .groupBy("top_genre")
        .agg(F.count("*").alias("users"), F.avg("loyalty_score").alias("avg_loyalty_score"))
    )


def genre_summary(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per genre: enriched plays, distinct listeners, mean listen time and fans.

    Fans are non-null users whose favourite is the genre (NULL matching NULL).
    Plays are joined to the catalog and summed per (user, genre); a window over each user's genre rows -- at most one per
    genre, so a heavy listener adds few rows -- marks the favourite, and one
    aggregate per genre then yields every column from a single scan.
    """
    copies = F.coalesce("copies", F.lit(1).cast("bigint"))
    per_genre_user = (
        join_catalog(listens.select(*PLAY), catalog_copies(tracks, "genre"))
        .groupBy("genre", "user_id")
        .agg(
            F.sum(copies).alias("plays"),
            F.sum(F.col("duration_sec").cast("double") * copies).alias("duration_sum"),
            F.sum(F.when(F.col("duration_sec").isNotNull(), copies)).alias("duration_n"),
        )
    )
    best = F.max(F.struct("plays", "genre")).over(Window.partitionBy("user_id"))
    is_fan = F.col("user_id").isNotNull() & (F.struct("plays", "genre") == best)
    return (
        per_genre_user.withColumn("fan", is_fan)
        .groupBy("genre")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("user_id").alias("listeners"),
            F.try_divide(F.sum("duration_sum"), F.sum("duration_n").cast("double")).alias(
                "avg_duration_sec"
            ),
            F.count_if("fan").alias("fans"),
        )
    )


def artist_play_stats(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per artist (non-null, exact text): enriched plays, distinct listeners,
    distinct songs and mean listen time.

    All but the listeners come from counts per song; listeners are counted from
    distinct pairs of artist and user.
    """
    credits = tracks.where(F.col("artist").isNotNull())
    plays = listens.where(F.col("song_id").isNotNull()).select(*PLAY)
    duration = F.col("duration_sec").cast("double")
    per_song = plays.groupBy("song_id").agg(
        F.count("*").alias("n"), F.sum(duration).alias("duration_sum"), F.count("duration_sec").alias("duration_n")
    )
    per_artist = (
        with_catalog(per_song, credits, "artist", keep_unmatched=False)
        .groupBy("artist")
        .agg(
            F.sum(weighted("n")).alias("plays"),
            F.count("*").alias("songs"),
            F.try_divide(F.sum(weighted("duration_sum")), F.sum(weighted("duration_n")).cast("double")).alias("avg_duration_sec"),
        )
    )
    known = plays.where(F.col("user_id").isNotNull())
    pairs = join_catalog(known, catalog_copies(credits, "artist"), "inner").select("artist", "user_id").distinct()
    listeners = pairs.groupBy("artist").agg(F.count("*").alias("listeners"))
    return per_artist.join(listeners, "artist", "left").select(
        "artist", "plays", F.coalesce("listeners", F.lit(0).cast("bigint")).alias("listeners"), "songs", "avg_duration_sec"
    )


def artist_loyalty_scores(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per non-null user: the most played artist among enriched plays with a known
    artist (ties to the greatest name), its plays, the user's enriched plays
    with a known artist, and their ratio."""
    plays = listens.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull()).select(*PLAY)
    artists = catalog_copies(tracks.where(F.col("artist").isNotNull()), "artist")
    per_artist = join_catalog(plays, artists, "inner").groupBy("user_id", "artist").agg(F.sum("copies").alias("plays"))
    return (
        per_artist.groupBy("user_id")
        .agg(best_of("plays", "artist").alias("best"), F.sum("plays").alias("total"))
        .select(
            "user_id",
            F.col("best").getField("artist").alias("top_artist"),
            F.col("best").getField("plays").alias("top_artist_plays"),
            F.col("total").alias("credited_plays"),
            ratio(F.col("best").getField("plays"), F.col("total")).alias("artist_loyalty_score"),
        )
    )


def genre_hour_matrix(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Enriched plays with a valid time per ``(genre, hour)``; empty pairs are absent."""
    per_song_hour = (
        timed_listens(listens).groupBy("song_id", "hour").agg(F.count("*").alias("n"))
    )
    return (
        with_catalog(per_song_hour, tracks, "genre")
        .groupBy("genre", "hour")
        .agg(F.sum(weighted("n")).alias("plays"))
    )


def genre_weekly_plays(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Enriched plays with a valid time per genre (NULL is one genre) and week.

    ``week_start`` is the Monday of the play's ISO week, as written (no zone).
    Plays are counted per song and week before meeting the catalog.
    """
    per_song_week = (
        timed_listens(listens)
        .groupBy("song_id", F.trunc(F.to_date("ts"), "week").alias("week_start"))
        .agg(F.count("*").alias("n"))
    )
    return (
        with_catalog(per_song_week, tracks, "genre")
        .groupBy("genre", "week_start")
        .agg(F.sum(weighted("n")).alias("plays"))
    )


def top_songs_per_genre(listens: DataFrame, tracks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` songs with most enriched plays in each non-null genre, ranked 1..n.

    Ties are broken by song id ascending.  The rank filter becomes a partial
    per-genre top-n before the shuffle, so a genre with millions of songs sends
    at most ``n`` rows per task to the final ranking.
    """
    per_song = (
        listens.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count("*").alias("n"))
    )
    per_genre_song = with_catalog(
        per_song, tracks.where(F.col("genre").isNotNull()), "genre", keep_unmatched=False
    ).select("genre", "song_id", weighted("n").alias("plays"))
    order = Window.partitionBy("genre").orderBy(F.desc("plays"), F.asc("song_id"))
    return (
        per_genre_song.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("genre", "rank", "song_id", "plays")
    )


def favorite_song_per_user(listens: DataFrame) -> DataFrame:
    """Each user's most played song (ties to the greatest song id) and its plays."""
    per_user_song = (
        listens.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(F.count("*").alias("plays"))
    )
    return per_user_song.groupBy("user_id").agg(best_of("plays", "song_id").alias("best")).select(
        "user_id",
        F.col("best").getField("song_id").alias("song_id"),
        F.col("best").getField("plays").alias("plays"),
    )


def favorite_genre_changes(favorites: DataFrame, listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Saved favourite genre against the one computed from the current log.

    ``favorites`` has canonical columns ``user_id, genre``.  Only users present
    in both with a non-null id are returned; two NULL genres count as equal.
    """
    current = user_favorite_genres(listens, tracks).where(F.col("user_id").isNotNull())
    saved = favorites.select("user_id", F.col("genre").alias("saved_genre"))
    return saved.join(
        current.select("user_id", F.col("genre").alias("current_genre")), "user_id", "inner"
    ).select(
        "user_id",
        "saved_genre",
        "current_genre",
        (~F.col("saved_genre").eqNullSafe(F.col("current_genre"))).alias("changed"),
    )


__all__ = [
    "artist_loyalty_scores",
    "artist_play_stats",
    "favorite_genre_changes",
    "favorite_genre_distribution",
    "favorite_song_per_user",
    "favorites_from_counts",
    "genre_hour_matrix",
    "genre_loyalty_scores",
    "genre_summary",
    "genre_weekly_plays",
    "loyal_users",
    "loyalty_by_top_genre",
    "loyalty_from_counts",
    "loyalty_from_favorites",
    "loyalty_from_totals",
    "top_songs_per_genre",
    "user_favorite_genres",
    "user_genre_counts",
]
