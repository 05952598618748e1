"""Level stretches of songs against all ways to cut the days."""

from __future__ import annotations

from datetime import date
from itertools import combinations
from math import log

import numpy as np

from encore import operators as op
from encore.operators.trends import best_stretches


def best_cut(plays, totals, cost):
    days, found = len(plays), []
    for n in range(days):
        for breaks in combinations(range(1, days), n):
            score = 0.0
            for a, b in zip((0, *breaks), (*breaks, days), strict=True):
                p, t = sum(plays[a:b]), sum(totals[a:b])
                score += (p * log(p / t) if p else 0) - cost
            found.append((-round(score, 9), n, breaks))
    return list(min(found)[2])


def test_best_of_all_cuts():
    random = np.random.default_rng(1)
    totals = random.integers(20, 200, 9)
    plays = np.minimum(totals, random.poisson(random.choice([0, 2, 30], (60, 9))))
    plays[0], plays[1] = 0, totals
    for cost in (1.0, 5.0):
        ends = best_stretches(plays.astype(float), totals.astype(float), cost)
        for row, song in zip(ends, plays.tolist(), strict=True):
            breaks, day = [], 0
            while (day := int(row[day])) < 9:
                breaks.append(day)
            assert breaks == best_cut(song, totals.tolist(), cost)


def test_planted_break(spark):
    """A song that nobody plays for five days and then everybody, beside one with a steady share."""
    rows = [(song, f"2025-03-{d:02} 12:00:00") for d in range(1, 11) for song, n in (("steady", 30), ("new", 40 * (d > 5)), ("other", 90 - 40 * (d > 5))) for _ in range(n)]
    rows += [(None, "2025-03-20 12:00:00"), ("steady", "2025-03-20"), ("steady", None)]
    listens = spark.createDataFrame(rows, "song_id string, timestamp string")
    got = {(r.song_id, r.first_day.day): tuple(r)[2:] for r in op.song_trend_breaks(listens).collect()}
    assert got["steady", 1] == (date(2025, 3, 10), 300, 0.25)
    assert got["new", 1] == (date(2025, 3, 5), 0, 0.0)
    assert got["new", 6] == (date(2025, 3, 10), 200, 1 / 3)
    assert len(got) == 5


def test_no_plays(spark):
    assert op.song_trend_breaks(spark.createDataFrame([], "song_id string, timestamp string")).collect() == []
