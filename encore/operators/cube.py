"""Plays and listeners for every combination of genre, mood, day and hour."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.catalog import PLAYS_PER_TASK, catalog_copies, join_catalog
from encore.operators.prepare import timed_listens

CUBE_COLUMNS = ("genre", "mood", "day", "hour")
# Base-2 logarithm of a sketch's registers: estimates are off by about 1.2% on average.
SKETCH_SIZE = 13


def listening_cube(listens: DataFrame, tracks: DataFrame, plays_per_task: int = PLAYS_PER_TASK) -> DataFrame:
    """Plays with a valid time by every subset of genre, mood, day and hour, as one table.

    ``level`` names a row's columns, joined by ``+``, or is ``all``; the other columns are NULL. A
    NULL genre or mood is a value of its own, also that of unknown songs. ``plays`` counts a play
    once for every catalog row of its song. ``approx_listeners`` estimates the different users.

    The log is read once and reduced to the finest level, each cell with its plays and a sketch of
    its listeners. All other levels are sums and unions of these cells.
    """
    plays = timed_listens(listens).select("user_id", "song_id", F.to_date("ts").alias("day"), "hour")
    joined = join_catalog(plays, catalog_copies(tracks, "genre", "mood"), plays_per_task=plays_per_task)
    cells = joined.groupBy(*CUBE_COLUMNS).agg(
        F.sum(F.coalesce("copies", F.lit(1))).alias("plays"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("listeners")
    )
    levels = []
    for chosen in product((True, False), repeat=len(CUBE_COLUMNS)):
        name = "+".join(c for c, own in zip(CUBE_COLUMNS, chosen, strict=True) if own) or "all"
        kept = (F.when(F.lit(own), F.col(c)).alias(c) for c, own in zip(CUBE_COLUMNS, chosen, strict=True))
        levels.append(F.struct(F.lit(name).alias("level"), *kept))
    spread = cells.select(F.explode(F.array(*levels)).alias("cell"), "plays", "listeners").select("cell.*", "plays", "listeners")
    listeners = F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("approx_listeners")
    return spread.groupBy("level", *CUBE_COLUMNS).agg(F.sum("plays").alias("plays"), listeners)
