"""Streams of plays keep their tables by joins and aggregates, also across a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from encore import operators as op
from encore import streaming as st
from encore.sources import schemas
from tests.conftest import normalized

START = dt.datetime(2025, 1, 1)


def arriving(spark, first, last):
    """Made-up plays, all at night: two busy listeners, a rare one and plays without a user."""
    users = ["ann", "bob", None, "ann"]
    rows = []
    for i in range(first, last):
        at = START + dt.timedelta(minutes=i)
        user = "cyd" if i % 20 == 0 else users[i % 4]
        rows.append((user, f"s{i * i % 5}", at.strftime("%Y-%m-%d %H:%M:%S"), 30, at))
    return spark.createDataFrame(rows, "user_id string, song_id string, timestamp string, duration_sec int, received_at timestamp_ntz").select(
        *[c.name for c in schemas.LISTENS.fields]
    )


def run_twice(spark, start):
    """Start a stream on some plays and again when more have come; returns all plays and the output folder."""
    root = tempfile.mkdtemp(prefix="encore-stream-")
    for first, last in ((0, 30), (30, 90)):
        arriving(spark, first, last).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        query = start(st.read_play_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/checkpoint")
        query.awaitTermination()
        # No listener's state is held, or passed through Python, one at a time.
        assert not query.lastProgress["stateOperators"]
    return arriving(spark, 0, 90), f"{root}/out"


@pytest.fixture(scope="module")
def taste(spark):
    tracks = spark.createDataFrame([("s0", "pop"), ("s1", "rock"), ("s1", "jazz"), ("s4", None)], "song_id string, genre string")
    return run_twice(spark, lambda plays, out, checkpoint: st.start_genre_taste(plays, tracks, out, checkpoint)), tracks


def test_favorite_genres_as_plays_arrive(spark, taste):
    (plays, out), tracks = taste
    assert normalized(st.read_favorite_genres(spark, out).collect()) == normalized(op.user_favorite_genres(plays, tracks).collect())


def test_genre_loyalty_scores_as_plays_arrive(spark, taste):
    (plays, out), tracks = taste
    assert normalized(st.read_genre_loyalty_scores(spark, out).collect()) == normalized(op.genre_loyalty_scores(plays, tracks).collect())


def test_user_genre_counts_as_plays_arrive(spark, taste):
    (plays, out), tracks = taste
    assert normalized(st.read_user_genre_counts(spark, out).collect()) == normalized(op.user_genre_counts(plays, tracks).collect())


def test_night_owl_alerts_as_plays_arrive(spark):
    plays, out = run_twice(spark, st.start_night_owl_alerts)
    times = {}
    for row in plays.orderBy("received_at").collect():
        times.setdefault(row.user_id, []).append(row.received_at)
    want = {(user, at[9]) for user, at in times.items() if user and len(at) >= 10}
    got = st.read_night_owl_alerts(spark, out).collect()
    assert {user for user, _ in want} == {"ann", "bob"}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
