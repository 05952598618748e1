"""Numbered plays, retention and the unified catalog on rows made up for the tests."""

from encore import operators as op

DELIVERY = "play_id long, user_id string, song_id string, timestamp string, duration_sec int, received_at timestamp_ntz"


def deliveries(spark, *rows):
    import datetime as dt

    return spark.createDataFrame([(*r[:5], dt.datetime(2025, 3, r[5])) for r in rows], DELIVERY)


def test_last_delivery_holds_and_null_loses_ties(spark):
    rows = deliveries(
        spark,
        (1, "a", "s", "2025-03-01 10:00:00", 10, 1),
        (1, "a", "s", "2025-03-01 10:00:00", None, 2),
        (2, "a", "s", "2025-03-01 10:00:00", None, 1),
        (2, "a", "s", "2025-03-01 10:00:00", 5, 1),
        (3, None, None, None, None, 1),
    )
    assert {r.play_id: r.duration_sec for r in op.deduplicated_plays(rows).collect()} == {1: None, 2: 5, 3: None}


def test_overlaps_across_midnight_and_touching_plays(spark):
    rows = deliveries(
        spark,
        (1, "a", "s", "2025-03-01 23:59:50", 20, 3),  # runs into the next day, where 2 starts
        (2, "a", "s", "2025-03-02 00:00:05", 5, 3),  # ends as 1 does
        (3, "a", "s", "2025-03-02 00:00:10", 5, 3),  # starts as both end
        (4, "b", "s", "2025-03-01 10:00:00", 5, 3),
        (5, "b", "s", "2025-03-01 10:00:00", 0, 3),  # never runs
        (6, "c", "s", "2025-03-01 10:00:00", 500000, 3),  # runs for days before 7 starts
        (7, "c", "s", "2025-03-05 10:00:00", 1, 3),
        (8, "c", "s", "2025-03-05 10:00:00", 1, 3),
    )
    got = {r[0]: tuple(r[1:]) for r in op.overlapping_plays(rows).collect()}
    assert got == {"a": (3, 2, 2), "b": (1, 0, 1), "c": (3, 3, 3)}


def test_one_spelling_per_genre(spark):
    rows = [
        ("s1", None, "x", "Hip Hop", None), ("s1", "T", "é", "pop", "m"), ("s2", "T", None, "hip-hop", None),
        ("s3", "T", None, "Hip Hop", None), ("s4", "T", None, "R&B", None), ("s5", "T", None, "RnB", None),
        ("s6", "T", None, "--", None), ("s7", "T", None, "Ｈíp　hop", None), ("s8", "T", None, None, None),
    ]
    tracks = spark.createDataFrame(rows, "song_id string, title string, artist string, genre string, mood string")
    got = {r.song_id: r for r in op.unified_catalog(tracks).collect()}
    assert {k: r.genre for k, r in got.items()} == {
        "s1": "pop", "s2": "Hip Hop", "s3": "Hip Hop", "s4": "R&B", "s5": "RnB", "s6": None, "s7": "Hip Hop", "s8": None
    }
    assert tuple(got["s1"]) == ("s1", "T", "é", "pop", "m")
