"""What artists are paid under two rules: all plays pooled, or each listener's fee by their own plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.catalog import join_catalog
from encore.storage import written

# A play earns its artist something from this many seconds on.
PAID_SECONDS = 30


def artist_payout_shares(listens: DataFrame, tracks: DataFrame, seconds: int = PAID_SECONDS) -> DataFrame:
    """Per artist: paid ``plays``, their ``pooled_share`` of all, and ``listener_share``.

    The latter is the mean, over all listeners with a paid play, of the artist's share of the
    listener's own paid plays, so a listener who plays music all day weighs no more than others.
    Plays of unknown songs, and of songs without an artist, go to a NULL artist. A song with
    several artists belongs to the greatest, so that no play is paid twice.

    The result per artist is written once to shared storage; only two totals reach this process.
    """
    paid = listens.where((F.col("duration_sec") >= seconds) & F.col("user_id").isNotNull()).select("user_id", "song_id")
    artists = tracks.groupBy("song_id").agg(F.max("artist").alias("artist"))
    own = join_catalog(paid, artists).groupBy("user_id", "artist").agg(F.count("*").alias("plays"))
    listener = Window.partitionBy("user_id")
    shares = own.select(
        "artist",
        "plays",
        (F.col("plays") / F.sum("plays").over(listener)).alias("share"),
        # Marks one row of each listener, to count them.
        (F.row_number().over(listener.orderBy("artist")) == 1).alias("first"),
    )
    sums = shares.groupBy("artist").agg(F.sum("plays").alias("plays"), F.sum("share").alias("share"), F.count_if("first").alias("listeners"))
    sums = written(sums, "artist_payout_shares")
    plays, listeners = sums.agg(F.sum("plays"), F.sum("listeners")).first() or (None, None)
    return sums.select("artist", "plays", (F.col("plays") / F.lit(plays)).alias("pooled_share"), (F.col("share") / F.lit(listeners)).alias("listener_share"))
