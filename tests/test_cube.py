"""The listening cube against exact counts of every level."""

from __future__ import annotations

import os

import pytest

from encore.plans import jobs
from tests.conftest import data_root, duckdb_rows

EXACT = r"""
WITH plays AS (
    SELECT user_id, song_id, try_cast(timestamp AS TIMESTAMP) AS ts FROM listens
    WHERE regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), enriched AS (
    SELECT user_id, genre, mood, ts::DATE AS day, hour(ts)::INTEGER AS hour FROM plays LEFT JOIN tracks USING (song_id) WHERE ts IS NOT NULL
)
SELECT grouping(genre), grouping(mood), grouping(day), grouping(hour), genre, mood, day, hour, count(*), count(DISTINCT user_id)
FROM enriched GROUP BY CUBE (genre, mood, day, hour)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_levels(spark, folder):
    tables = os.path.join(data_root(), folder)
    exact = {}
    for row in duckdb_rows(tables, EXACT)[1]:
        level = "+".join(c for c, out in zip(("genre", "mood", "day", "hour"), row, strict=False) if not out) or "all"
        exact[level, *row[4:8]] = row[8:]
    rows = jobs.listening_cube(spark, tables).collect()
    got = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(rows) == len(got) and got.keys() == exact.keys()
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in exact.items()}
    off = [max(0, abs(got[k][1] - n) - 1) and abs(got[k][1] - n) / n for k, (_, n) in exact.items()]
    assert max(off) <= 0.2 and sum(x > 0.05 for x in off) <= 0.01 * len(off)
