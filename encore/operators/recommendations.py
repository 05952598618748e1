"""Songs that listeners may like, learned from what everybody plays.

A song's chance to be played next by a listener is that of its genre times the song's share of all
plays of the genre. A listener's chances of genres are their own shares of plays, drawn towards
everybody's as if they had made a few more plays at random.

So songs have one order within each genre, the same for all, and one over all genres. A listener's
best songs are among the first open ones of the genres they play and of all songs. The places of
these follow from the places of the songs that the listener knows, so nobody is paired with the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.catalog import PLAYS_PER_TASK, join_catalog
from encore.operators.places import with_places
from encore.operators.prepare import timed_listens
from encore.storage import written

# Plays at random by which a listener's shares of genres are drawn towards everybody's.
RANDOM_PLAYS = 5
# Places of each shelf whose songs are sent to every task.
FIRST_PLACES = 100
# The shelf that holds the songs of all genres.
_ALL = ""


def song_recommendations(
    listens: DataFrame,
    tracks: DataFrame,
    day: str,
    n: int = 10,
    random_plays: float = RANDOM_PLAYS,
    plays_per_task: int = PLAYS_PER_TASK,
    first_places: int = FIRST_PLACES,
) -> DataFrame:
    """``n`` catalog songs for each listener that they have not played before ``day``: user_id, rank, song_id.

    Only plays with a valid time before ``day`` and a user id count, and every listener with one
    gets recommendations, fewer than ``n`` only if fewer songs are left. Ties go to the song with
    more plays, then to the smaller song id. A song listed under several genres counts for the
    greatest. Intermediate tables are written when this function is called.
    """
    known = timed_listens(listens).where(F.col("user_id").isNotNull() & (F.col("ts") < F.lit(day).cast("timestamp_ntz")))
    heard = written(known.groupBy("user_id", "song_id").agg(F.count("*").alias("plays")), "heard-songs")
    genre = F.coalesce(F.concat(F.lit("genre "), F.max("genre")), F.lit("no genre"))
    songs = tracks.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(genre.alias("genre"))
    songs = songs.join(heard.groupBy("song_id").agg(F.sum("plays").alias("song_plays")), "song_id", "left").fillna(0, "song_plays")
    shelves = songs.select("song_id", "song_plays", F.explode(F.array(F.lit(_ALL), "genre")).alias("shelf"))
    shelves = written(with_places(shelves, "shelf", [F.desc("song_plays"), F.col("song_id")], "song_plays"), "song-shelves")
    total = shelves.where(F.col("shelf") == _ALL).agg(F.max("group_weight")).first()[0] or 1

    # Before a listener's k-th known song on a shelf lie as many open ones as its place less k.
    # Each song brings its places on both shelves; one unknown to the catalog has none.
    spot = F.struct("shelf", "place")
    both = shelves.groupBy("song_id").agg(F.min(spot).alias("overall"), F.max(spot).alias("own"))
    placed = join_catalog(heard, both, "left", plays_per_task).select("user_id", "plays", "overall", "own").repartition("user_id")
    placed = placed.select("user_id", "plays", F.explode(F.array("overall", "own")).alias("spot"))
    placed = placed.select("user_id", "plays", F.coalesce("spot.shelf", F.lit(_ALL)).alias("shelf"), "spot.place")
    order = Window.partitionBy("user_id", "shelf").orderBy(F.asc_nulls_last("place"))
    placed = placed.select("user_id", "shelf", "plays", (F.col("place") - F.row_number().over(order)).alias("open_before"))
    known_before = [F.count_if(F.col("open_before") < i) + i for i in range(1, n + 1)]
    taste = placed.groupBy("user_id", "shelf").agg(F.sum("plays").alias("taste"), F.array(*known_before).alias("places"))
    taste = written(taste, "tastes")

    # Nearly all open places are among the first of their shelf. Those songs go to every task, so that
    # a listener's rows stay together until the best are found; only the rest meets the catalog in a shuffle.
    own = F.when(F.col("shelf") == _ALL, 0.0).otherwise(F.col("taste") * F.col("song_plays") / F.greatest("group_weight", F.lit(1)))
    scored = ["user_id", "song_id", (own + random_plays * F.col("song_plays") / total).alias("score"), "song_plays"]
    is_first = F.col("place") <= first_places
    spots = shelves.select("shelf", "place", "song_id", "song_plays", "group_weight")
    wanted = ["user_id", "taste", "shelf", F.explode("places").alias("place")]
    first = taste.repartition("user_id").select(wanted).where(is_first).join(F.broadcast(spots.where(is_first)), ["shelf", "place"])
    later = taste.select(wanted).where(~is_first).select("user_id", "taste", spot.alias("spot"))
    later_spots = spots.where(~is_first).select(spot.alias("spot"), "song_id", "song_plays", "group_weight")
    later = join_catalog(later, later_spots, "inner", plays_per_task, key="spot").select("*", "spot.shelf")
    found = _best(first.select(scored), n).drop("rank").union(later.select(scored))
    return _best(found.repartition("user_id"), n).select("user_id", "rank", "song_id")


def _best(found: DataFrame, n: int) -> DataFrame:
    """The ``n`` best of each listener's songs; one found on both shelves has its full score on that of its genre."""
    found = found.groupBy("user_id", "song_id").agg(F.max("score").alias("score"), F.max("song_plays").alias("song_plays"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("song_plays"), "song_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
