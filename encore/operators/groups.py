"""Groups of listeners with like taste and listening hours.

A listener's profile is the shares of their plays in each hour of the day and each genre. Groups
come from k-means: centres are fitted to a bounded sample from many starts, and then moved by passes
over all listeners until next to none changes group. A pass sends one sum per centre and share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.catalog import PLAYS_PER_TASK, catalog_copies, join_catalog
from encore.operators.prepare import timed_listens
from encore.storage import written

# Listeners to whom the first centres are fitted, at most about so many, and from how many starts.
SAMPLE, STARTS = 10_000, 20
# Passes end when at most this share of listeners changes group.
_SETTLED = 0.001


def listener_profiles(listens: DataFrame, tracks: DataFrame, plays_per_task: int = PLAYS_PER_TASK) -> tuple[DataFrame, list[str | None]]:
    """One row per listener with ``profile``: shares of 24 hours and then of the genres, which are returned too.

    Counts plays with a valid time and a user id, once for every catalog row of their song. The
    genres are those of the catalog; NULL is one of them and also that of unknown songs.
    """
    plays = timed_listens(listens).where(F.col("user_id").isNotNull()).select("user_id", "song_id", "hour")
    joined = join_catalog(plays, catalog_copies(tracks, "genre"), plays_per_task=plays_per_task)
    counts = joined.groupBy("user_id", "hour", "genre").agg(F.sum(F.coalesce("copies", F.lit(1))).alias("plays"))
    named = [r.genre for r in tracks.select("genre").where(F.col("genre").isNotNull()).distinct().orderBy("genre").collect()]
    genres = [None, *named]
    place = {genre: 24 + i for i, genre in enumerate(genres)}

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, found = batch.column("cells"), np.zeros((batch.num_rows, 24 + len(genres)))
            listener = np.repeat(np.arange(batch.num_rows), cells.value_lengths().to_numpy())
            hour, genre, n = (cells.flatten().field(i) for i in range(3))
            n = n.to_numpy().astype(float)
            np.add.at(found, (listener, hour.to_numpy()), n)
            np.add.at(found, (listener, [place[g] for g in genre.to_pylist()]), n)
            found /= found[:, :24].sum(1, keepdims=True)
            lists = pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), lists], names=["user_id", "profile"])

    cells = counts.groupBy("user_id").agg(F.collect_list(F.struct("hour", "genre", "plays")).alias("cells"))
    return cells.mapInArrow(profiles, "user_id string, profile array<double>"), genres


def _distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((profiles**2).sum(1)[:, None] - 2 * profiles @ centres.T + (centres**2).sum(1), 0)


def fit_centres(profiles: np.ndarray, groups: int, starts: int = STARTS, seed: int = 11) -> np.ndarray:
    """The best of several k-means runs; fewer centres only if there are fewer different profiles."""
    draw, best, least = np.random.default_rng(seed), profiles[:0], np.inf
    for _ in range(starts if len(profiles) else 0):
        centres = profiles[draw.integers(len(profiles), size=1)]
        while len(centres) < groups:
            far = _distances(profiles, centres).min(1)
            far[far < 1e-12] = 0
            if not far.any():
                break
            centres = np.append(centres, profiles[draw.choice(len(profiles), size=1, p=far / far.sum())], 0)
        spread = np.inf
        for _ in range(100):
            distances = _distances(profiles, centres)
            group, before, spread = distances.argmin(1), spread, distances.min(1).sum()
            if spread >= before * (1 - 1e-9):
                break
            for i in range(len(centres)):
                # A centre that has lost all its listeners goes to the one that is farthest from its own.
                own = profiles[group == i]
                centres[i] = own.mean(0) if len(own) else profiles[distances.min(1).argmax()]
        if spread < least * (1 - 1e-9):
            best, least = centres, spread
    return best


def _profiles(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("profile").flatten().to_numpy().reshape(batch.num_rows, -1)


def _moved(profiles: DataFrame, centres: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Means and sizes of the groups around ``centres``, and how many listeners had another group ``before``."""
    k, width = centres.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 2))  # shares, listeners, and those from another group
        for batch in batches:
            rows = _profiles(batch)
            group = _distances(rows, centres).argmin(1)
            other = np.ones(len(rows)) if before is None else group != _distances(rows, before).argmin(1)
            np.add.at(total, group, np.column_stack([rows, np.ones(len(rows)), other]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    found = profiles.select("profile").mapInArrow(sums, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(k * (width + 2))
    total[[r.cell for r in found]] = [r.total for r in found]
    total = total.reshape(k, -1)
    size = total[:, width]
    means = np.where(size[:, None] > 0, total[:, :width] / np.maximum(size, 1)[:, None], centres)
    return means, size.astype(int), int(total[:, -1].sum())


def listener_groups(
    listens: DataFrame, tracks: DataFrame, groups: int = 8, most_passes: int = 50, sample: int = SAMPLE
) -> tuple[DataFrame, DataFrame]:
    """Each listener's ``group_no``, 1 for the largest group, and a table that describes the groups.

    The description has ``group_no``, its number of ``listeners`` and its mean shares: ``hours``, 24
    numbers, and ``genres``, a name and a share each. The same log gives the same groups at every
    run. Profiles are written and passed over when this function is called.
    """
    spark = listens.sparkSession
    profiles, genres = listener_profiles(listens, tracks)
    profiles = written(profiles, "listener-profiles")
    listeners = profiles.count()
    drawn = F.pmod(F.xxhash64("user_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample / max(listeners, 1))
    some = np.array([r.profile for r in profiles.where(drawn).orderBy("user_id").collect()]).reshape(-1, 24 + len(genres))
    centres, before = fit_centres(some, groups), None
    means, sizes = centres, np.zeros(len(centres), int)
    for turn in range(1, most_passes + 1 if len(centres) else 0):
        means, sizes, changed = _moved(profiles, centres, before)
        if changed <= _SETTLED * listeners or turn == most_passes:
            break
        centres, before = means, centres
    order = np.lexsort([*means.T[::-1], -sizes]) if len(centres) else np.zeros(0, int)
    centres, means, sizes = centres[order], means[order], sizes[order]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = _distances(_profiles(batch), centres).argmin(1) + 1
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(group, pa.int32())], names=["user_id", "group_no"])

    described = [(i, int(n), c[:24].tolist(), list(zip(genres, c[24:].tolist(), strict=True))) for i, (n, c) in enumerate(zip(sizes, means, strict=True), 1)]
    schema = "group_no int, listeners long, hours array<double>, genres array<struct<genre: string, share: double>>"
    return profiles.mapInArrow(assign, "user_id string, group_no int"), spark.createDataFrame(described, schema)
