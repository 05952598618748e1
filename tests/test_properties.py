"""Invariants between analyses, on small random logs built by Hypothesis.

The logs are made up for the test: a few users and songs (some unknown to the
catalog), NULL users, bad timestamps, NULL durations and a catalog with a
repeated song id.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore import operators as op
from encore.sources import schemas

USERS = ["u1", "u2", "u3", None]
SONGS = ["s1", "s2", "s3", "s4", "s9", None]
CATALOG = [
    ("s1", "T1", "A1", "Pop", "Happy"),
    ("s2", "T2", "A2", "Rock", "Sad"),
    ("s3", "T3", "A1", None, "Chill"),
    ("s4", "T4", "A3", "Jazz", "Sad"),
]
RECEIVED = dt.datetime(2025, 4, 1)

valid_time = st.builds(
    lambda d, s: (dt.datetime(2025, 3, 1) + dt.timedelta(days=d, seconds=s)).strftime("%Y-%m-%d %H:%M:%S"),
    st.integers(0, 27),
    st.integers(0, 86399),
)
any_time = st.one_of(valid_time, st.sampled_from(["", "N/A", "2025-02-30 01:00:00", "2025-03-01", None]))


def plays_strategy(times):
    return st.lists(
        st.tuples(st.sampled_from(USERS), st.sampled_from(SONGS), times, st.one_of(st.none(), st.integers(0, 400))),
        min_size=1,
        max_size=40,
    )


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    return spark.createDataFrame([(*r, RECEIVED) for r in rows], schemas.LISTENS)


def catalog(spark, repeated: bool):
    rows = CATALOG + ([("s1", "T1b", "A9", "Pop", "Sad")] if repeated else [])
    return spark.createDataFrame(rows, schemas.TRACKS)


def total(df, column):
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


@SETTINGS
@given(rows=plays_strategy(any_time), repeated=st.booleans())
def test_counts_add_up(spark, rows, repeated):
    plays, tracks = frame(spark, rows), catalog(spark, repeated)
    enriched = op.enrich_listens(plays, tracks).count()
    assert total(op.user_genre_counts(plays, tracks), "plays") == enriched
    assert total(op.genre_loyalty_scores(plays, tracks).where(F.col("user_id").isNotNull()), "total_plays") == (
        op.enrich_listens(plays, tracks).where(F.col("user_id").isNotNull()).count()
    )
    assert total(op.user_play_totals(plays), "total_plays") == len(rows)
    valid = op.valid_listens(plays).count()
    assert total(op.hourly_histogram(plays), "listens") == valid
    assert valid + op.bad_timestamp_count(plays).first()[0] == len(rows)
    profile = op.user_night_profile(plays)
    assert total(op.night_count_histogram(profile), "users") == profile.count()
    assert total(op.night_share_histogram(profile), "users") == profile.count()
    songs = op.avg_listen_time_per_song(plays, tracks)
    if not repeated:
        assert total(songs, "play_count") == len(rows)


@SETTINGS
@given(rows=plays_strategy(valid_time))
def test_twin_analyses_agree_on_clean_logs(spark, rows):
    rows = [r for r in rows if r[0] is not None] or [("u1", "s1", "2025-03-01 01:00:00", 10)]
    plays, tracks = frame(spark, rows), catalog(spark, False)
    scores = op.genre_loyalty_scores(plays, tracks)
    rebuilt = op.loyalty_from_favorites(op.user_favorite_genres(plays, tracks), plays)
    assert sorted(scores.collect()) == sorted(rebuilt.collect())
    proportions = op.night_play_proportions(plays).select(
        "user_id", "total_play_count", "night_play_count", "night_play_proportion"
    )
    profile = op.user_night_profile(plays).where(F.col("night_play_count") > 0)
    assert sorted(proportions.collect()) == sorted(profile.collect())


@SETTINGS
@given(rows=plays_strategy(any_time))
def test_results_do_not_depend_on_partitioning_or_zone(spark, rows):
    plays, tracks = frame(spark, rows), catalog(spark, True)
    base = sorted(op.user_listening_summary(plays, tracks).collect())
    spread = sorted(op.user_listening_summary(plays.repartition(7), tracks).collect())
    assert base == spread
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = sorted(op.user_listening_summary(plays, tracks).collect())
        hours = sorted(op.hourly_histogram(plays).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shifted == base
    assert hours == sorted(op.hourly_histogram(plays).collect())
