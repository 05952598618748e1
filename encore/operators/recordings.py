"""Songs that stand in the catalog more than once under different ids, misspellings included.

Comparing every title with every other is out of the question for a large catalog. Of two texts
at most k single-character steps apart, one can be cut into k + 1 pieces of which the other
holds at least one unchanged, moved by k places at most. So distinct texts are joined by such
pieces and their places, and only pairs that meet are compared in full. No pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.storage import written


def plain_text(text: str) -> Column:
    """Lower case without white space; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", ""), F.lit(""))


def steps_allowed(length: Column) -> Column:
    """Steps that two texts may be apart to count as alike, by the length of the shorter one."""
    return F.when(length < 5, 0).when(length < 10, 1).otherwise(2)


def _pieces(length: Column, moves: bool) -> Column:
    """Pieces of ``text`` as it is cut at ``length``, each at its place, or at all places it may have moved to."""
    steps = steps_allowed(length)

    def piece(number: Column, move: Column) -> Column:
        start, end = (F.floor(n * length / (steps + 1)) for n in (number, number + 1))
        at = (start + move).cast("int")
        fits = (at >= 0) & (end + move <= F.length("text"))
        return F.when(fits, F.struct(length.alias("length"), number.alias("number"), F.substring("text", at + 1, (end - start).cast("int")).alias("piece")))

    places = F.sequence(-steps, steps) if moves else F.array(F.lit(0))
    return F.flatten(F.transform(F.sequence(F.lit(0), steps), lambda number: F.transform(places, lambda move: piece(number, move))))


def alike_texts(texts: DataFrame) -> DataFrame:
    """All ordered pairs of alike values of the column ``text``, each value with itself included: text, other.

    NULL is like nothing, not even itself.
    """
    texts = texts.where("text IS NOT NULL").distinct()
    size = F.length("text")
    shorter = texts.select(F.col("text").alias("other"), F.explode(_pieces(size, moves=False)).alias("key"))
    lengths = F.filter(F.sequence(F.greatest(size - 2, F.lit(1)), size), lambda n: size - n <= steps_allowed(n))
    longer = texts.select("text", F.explode(F.array_distinct(F.flatten(F.transform(lengths, lambda n: _pieces(n, moves=True))))).alias("key"))
    near = F.levenshtein("text", "other", 2).between(0, steps_allowed(F.length("other")))
    found = longer.join(shorter, "key").where((F.col("text") != F.col("other")) & near).select("text", "other")
    return found.union(found.select("other", "text")).distinct().union(texts.select("text", F.col("text").alias("other")))


def smallest_linked(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: node, smallest.

    ``links`` holds each link in both directions as ``node, other``, and each node with itself.
    Every round takes the smallest label among a node's neighbours, then that label's own label,
    so labels travel ever farther. Each round is written to shared storage.
    """
    labels = links.where("node = other").select("node", F.col("node").alias("smallest"))
    while True:
        own = F.max(F.when(F.col("node") == F.col("other"), F.col("smallest")))
        seen = links.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("smallest").alias("low"), own.alias("own"))
        seen = written(seen, "linked-songs")
        if seen.where("low != own").isEmpty():
            return labels
        labels = written(seen.select("node", "low").join(seen.select(F.col("node").alias("low"), F.col("low").alias("smallest")), "low").select("node", "smallest"), "linked-songs")


def similar_catalog_songs(tracks: DataFrame) -> DataFrame:
    """Each song id with ``recording_id``, the smallest id of its recording, and the recording's number of ``songs``.

    Catalog rows name the same recording if both their titles and their artists are alike, or if
    they share an id, and so do rows connected through others. Rows without a title or an artist
    are only like those of their own id.

    Each distinct pair of title and artist looks up the pairs that are like it by both at once, so
    neither a common title nor an artist with many songs brings many rows together.
    """
    rows = written(tracks.select("song_id", plain_text("title").alias("title"), plain_text("artist").alias("artist")).distinct(), "catalog-names")
    named = rows.where("title IS NOT NULL AND artist IS NOT NULL")
    # One song stands for all with the same title and artist.
    names = written(named.groupBy("title", "artist").agg(F.min("song_id").alias("first")), "catalog-names")
    titles, artists = (written(alike_texts(names.select(F.col(c).alias("text"))).toDF(c, f"like_{c}"), f"alike-{c}s") for c in ("title", "artist"))
    others = names.select(F.col("title").alias("like_title"), F.col("artist").alias("like_artist"), F.col("first").alias("other"))
    like = names.join(titles, "title").join(artists, "artist").join(others, ["like_title", "like_artist"]).select(F.col("first").alias("node"), "other")
    same = named.join(names, ["title", "artist"]).select(F.col("song_id").alias("node"), F.col("first").alias("other"))
    songs = rows.select("song_id").distinct()
    links = like.union(same).union(same.select("other", "node")).union(songs.select("song_id", "song_id")).distinct()
    found = smallest_linked(written(links, "linked-songs"))
    sizes = found.groupBy("smallest").agg(F.count("*").alias("songs"))
    return found.join(sizes, "smallest").select(F.col("node").alias("song_id"), F.col("smallest").alias("recording_id"), "songs")
