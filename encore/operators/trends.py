"""Days on which a song's share of all plays jumped to a new level."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.prepare import timed_listens

# What a further stretch must add to the log-likelihood of a song's plays.
STRETCH_COST = 5.0
# Songs whose stretches are found together.
_SONGS = 1024
_TIE = 1e-9


def best_stretches(plays: np.ndarray, totals: np.ndarray, cost: float = STRETCH_COST) -> np.ndarray:
    """For each song (row of ``plays``) and day, where the stretch that begins there would best end.

    A stretch with p of all t plays scores p ln(p / t) less ``cost``. The best cut of the days from
    some day on is its first stretch and the best cut of the rest, so the last day comes first.
    Of equal cuts, the one with fewer stretches is best, then the one that breaks earlier.
    """
    songs, days = plays.shape
    p, t = (np.concatenate([np.zeros((*x.shape[:-1], 1)), x.cumsum(-1)], -1) for x in (plays, totals))
    score, stretches = np.zeros((songs, days + 1)), np.zeros((songs, days + 1), int)
    ends = np.full((songs, days), days)
    every = np.arange(songs)
    for day in range(days - 1, -1, -1):
        own = p[:, day + 1 :] - p[:, day : day + 1]
        log = np.log(np.maximum(own, 1) / (t[day + 1 :] - t[day]))
        found = own * log - cost + score[:, day + 1 :]
        best = found.max(1, keepdims=True)
        count = np.where(found >= best - _TIE * np.maximum(1, -best), stretches[:, day + 1 :], days + 1)
        at = count.argmin(1)
        ends[:, day], score[:, day], stretches[:, day] = day + 1 + at, found[every, at], count[every, at] + 1
    return ends


def song_trend_breaks(listens: DataFrame, cost: float = STRETCH_COST) -> DataFrame:
    """Stretches of days in which a song keeps its share of all plays: song_id, first_day, last_day, plays, share.

    Days without any play are no days. The log is reduced to plays per song and day; only the
    totals of the days reach the driver. Each song's days are then cut in one step, many songs
    at a time.
    """
    timed = timed_listens(listens).where(F.col("song_id").isNotNull())
    daily = timed.groupBy("song_id", F.to_date("ts").alias("day")).agg(F.count("*").alias("plays"))
    totals = {r.day: r.plays for r in daily.groupBy("day").agg(F.sum("plays").alias("plays")).orderBy("day").collect()}
    days, total = list(totals), np.array(list(totals.values()), float)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {day: i for i, day in enumerate(days)}
        for whole in batches:
            for batch in (whole.slice(i, _SONGS) for i in range(0, whole.num_rows, _SONGS)):
                plays = np.zeros((batch.num_rows, len(days)))
                for song, row in enumerate(batch.column("daily").to_pylist()):
                    for one in row:
                        plays[song, place[one["day"]]] = one["plays"]
                ends = best_stretches(plays, total, cost)
                rows: list[tuple[int, date, date, int, float]] = []
                for song in range(batch.num_rows):
                    day = 0
                    while day < len(days):
                        end = int(ends[song, day])
                        p = int(plays[song, day:end].sum())
                        rows.append((song, days[day], days[end - 1], p, p / float(total[day:end].sum())))
                        day = end
                song, *columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("song_id").take(pa.array(song)), *map(pa.array, columns)], names=["song_id", "first_day", "last_day", "plays", "share"])

    songs = daily.groupBy("song_id").agg(F.collect_list(F.struct("day", "plays")).alias("daily"))
    return songs.mapInArrow(cut, "song_id string, first_day date, last_day date, plays long, share double")
