"""Edge rules on a small hand-built log, with expected rows worked out by hand.

The rows are made up for the test: a genre tie, both ends of the night window,
a duplicate play, a daylight-saving hour, unknown songs, a NULL user, text that
is not a time, an impossible date and a NULL duration.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore import operators as op
from encore.sources import schemas

TRACKS = [
    ("s1", "Alpha", "A1", "Pop", "Happy"),
    ("s2", "Beta", "A2", "Rock", "Sad"),
    ("s3", "Gamma", "A1", "Jazz", "Chill"),
    ("s4", "Delta", "A3", "Classical", "Energetic"),
]
PLAYS = [
    ("u1", "s1", "2025-03-01 00:00:00", 100),
    ("u1", "s1", "2025-03-01 04:59:59", 200),
    ("u1", "s2", "2025-03-01 05:00:00", 60),
    ("u1", "s2", "2025-03-01 23:59:59", 120),
    ("u2", "s1", "2025-03-09 02:30:00", 30),
    ("u2", "s1", "2025-03-02 12:00:00", 30),
    ("u2", "s1", "2025-03-02 12:00:00", 30),
    ("u2", "s1", "2025-03-02 13:00:00", 30),
    ("u2", "s3", "2025-03-02 14:00:00", 300),
    ("u3", "s9", "2025-03-03 10:00:00", 40),
    ("u3", "s9", "2025-03-03 11:00:00", 50),
    ("u3", "s3", "2025-03-03 12:00:00", 100),
    ("u4", "s9", "2025-03-04 02:00:00", 60),
    ("u4", "s3", "not-a-time", 200),
    ("u5", "s2", "2025-02-30 01:00:00", None),
    (None, "s2", "2025-03-05 03:00:00", 90),
]


@pytest.fixture(scope="module")
def tables(spark):
    import datetime as dt

    received = dt.datetime(2025, 3, 6)
    plays = spark.createDataFrame([(*p, received) for p in PLAYS], schemas.LISTENS)
    tracks = spark.createDataFrame(TRACKS, schemas.TRACKS)
    return plays, tracks


def rows(df, *columns):
    return sorted(
        (tuple(r[c] for c in columns) for r in df.collect()),
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )


def test_loyalty_rules(tables):
    plays, tracks = tables
    got = {r["user_id"]: r for r in op.genre_loyalty_scores(plays, tracks).collect()}
    assert (got["u1"]["top_genre"], got["u1"]["top_genre_plays"], got["u1"]["total_plays"]) == ("Rock", 2, 4)
    assert got["u2"]["loyalty_score"] == pytest.approx(0.8)
    assert got["u3"]["top_genre"] is None and got["u3"]["loyalty_score"] == pytest.approx(2 / 3)
    assert got["u4"]["top_genre"] == "Jazz" and got["u4"]["loyalty_score"] == 0.5
    assert got["u5"]["top_genre"] == "Rock" and got["u5"]["loyalty_score"] == 1.0
    assert got[None]["top_genre"] == "Rock"
    assert got[None]["total_plays"] is None and got[None]["loyalty_score"] is None
    loyal = op.loyal_users(op.genre_loyalty_scores(plays, tracks), 0.8)
    assert [r["user_id"] for r in loyal.collect()] == ["u5"]


def test_night_proportions_start_from_night_counts(tables):
    plays, _ = tables
    got = rows(op.night_play_proportions(plays), "user_id", "night_play_count", "total_play_count")
    assert got == [("u1", 2, 4), ("u2", 1, 5), ("u4", 1, 2), (None, 1, None)]


def test_night_profile_starts_from_valid_plays(tables):
    plays, _ = tables
    got = rows(op.user_night_profile(plays), "user_id", "total_play_count", "night_play_count")
    assert got == [("u1", 4, 2), ("u2", 5, 1), ("u3", 3, 0), ("u4", 1, 1)]


def test_owl_thresholds_and_order(tables):
    plays, _ = tables
    counts = op.night_play_counts(plays)
    assert op.night_owls_by_count(counts, 10).count() == 0
    assert [r["user_id"] for r in op.night_owls_by_count(counts, 2).collect()] == ["u1"]
    owls = op.night_owls_by_proportion(op.night_play_proportions(plays), 0.2)
    assert [r["user_id"] for r in owls.collect()] == ["u1", "u4", "u2"]


def test_song_means_skip_null_durations(tables):
    plays, tracks = tables
    got = rows(op.avg_listen_time_per_song(plays, tracks), "song_id", "title", "avg_duration_sec", "play_count")
    assert got == [
        ("s1", "Alpha", 70.0, 6),
        ("s2", "Beta", 90.0, 4),
        ("s3", "Gamma", 200.0, 3),
        ("s9", None, 50.0, 3),
    ]


def test_time_rules(tables):
    plays, _ = tables
    assert op.night_plays(plays).count() == 5
    assert op.bad_timestamp_count(plays).first()["bad_timestamps"] == 2
    hist = {r["hour"]: r["listens"] for r in op.hourly_histogram(plays).collect()}
    assert len(hist) == 24 and hist[12] == 3 and hist[2] == 2
    assert {h for h, n in hist.items() if n == 1} == {0, 3, 4, 5, 10, 11, 13, 14, 23}
    assert sum(hist.values()) == 14


def test_hours_ignore_session_time_zone(spark, tables):
    plays, _ = tables
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hist = {r["hour"]: r["listens"] for r in op.hourly_histogram(plays).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hist[2] == 2 and hist[3] == 1


def test_count_histogram_has_empty_bins(tables):
    plays, _ = tables
    hist = [(r["night_play_count"], r["users"]) for r in op.night_count_histogram(op.user_night_profile(plays)).collect()]
    assert len(hist) == 14
    assert hist[:3] == [(0, 1), (1, 2), (2, 1)]
    assert all(n == 0 for _, n in hist[3:])


def test_top_night_owls_order(tables):
    plays, _ = tables
    top = op.top_night_owls(op.user_night_profile(plays), 20)
    assert [r["user_id"] for r in top.collect()] == ["u1", "u2", "u4", "u3"]


def test_scatter_and_rebuilt_loyalty(tables):
    plays, tracks = tables
    scores = op.genre_loyalty_scores(plays, tracks)
    got = rows(op.loyalty_vs_night(scores, op.user_night_profile(plays)), "user_id", "loyalty_score", "night_play_proportion")
    assert got == [
        ("u1", 0.5, 0.5),
        ("u2", pytest.approx(0.8), pytest.approx(0.2)),
        ("u3", pytest.approx(2 / 3), 0.0),
        ("u4", 0.5, 1.0),
        ("u5", 1.0, 0.0),
        (None, 0.0, 0.0),
    ]
    favorites = op.user_favorite_genres(plays, tracks)
    rebuilt = rows(op.loyalty_from_favorites(favorites, plays), "user_id", "total_plays", "loyalty_score")
    assert rebuilt == [
        ("u1", 4, 0.5),
        ("u2", 5, pytest.approx(0.8)),
        ("u3", 3, pytest.approx(2 / 3)),
        ("u4", 1, 1.0),
        ("u5", 0, 0.0),
        (None, 0, 0.0),
    ]


def test_repeated_catalog_key_inflates_enriched_totals_only(spark, tables):
    plays, tracks = tables
    doubled = tracks.unionByName(spark.createDataFrame([("s1", "Alpha", "A1", "Pop", "Happy")], schemas.TRACKS))
    scores = {r["user_id"]: r["total_plays"] for r in op.genre_loyalty_scores(plays, doubled).collect()}
    assert scores["u2"] == 9 and scores["u1"] == 6
    night = {r["user_id"]: r["total_play_count"] for r in op.night_play_proportions(plays).collect()}
    assert night["u2"] == 5
    songs = op.avg_listen_time_per_song(plays, doubled).where(F.col("song_id") == "s1")
    assert songs.count() == 2
    enriched = op.enrich_listens(plays, doubled)
    assert enriched.count() == len(PLAYS) + 6


def test_empty_log(spark, tables):
    _, tracks = tables
    empty = spark.createDataFrame([], schemas.LISTENS)
    assert op.hourly_histogram(empty).count() == 24
    assert op.night_count_histogram(op.user_night_profile(empty)).count() == 14
    assert op.genre_loyalty_scores(empty, tracks).count() == 0
    assert op.dataset_counts(empty, tracks).first().asDict() == {"total_logs": 0, "total_songs": 4}


def test_night_window_must_not_wrap(tables):
    plays, _ = tables
    with pytest.raises(ValueError):
        op.night_plays(plays, 22, 4)



def test_hour_windows_keep_wall_clock_in_any_zone(spark):
    import datetime as dt

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 02:30:00",)], "t string")
        start = df.select(
            F.window(F.col("t").cast("timestamp_ntz"), "1 hour").getField("start").alias("w")
        ).first()["w"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert start == dt.datetime(2025, 3, 9, 2, 0)


def test_sessions_split_on_long_gaps(tables):
    plays, _ = tables
    got = {r["user_id"]: (r["sessions"], r["mean_session_sec"]) for r in op.listening_sessions(plays).collect()}
    # u1 plays at 00:00:00, 04:59:59, 05:00:00 and 23:59:59: three sessions, one second in all.
    assert got["u1"] == (3, pytest.approx(1 / 3))
    # u2 plays twice at 12:00, then at 13:00, 14:00 and a week later: four sessions of 0 seconds.
    assert got["u2"] == (4, 0.0)
    assert None not in got and "u5" not in got
