"""Column expressions: strict play-time parsing, lenient counts, exact buckets, favourites."""

from __future__ import annotations

import datetime as dt

import pytest

from encore.functions import best_of, is_night, lenient_count, play_time, tenth_bucket
from encore.sources import conform_columns, conform_saved_favorites, conform_saved_night


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-09 02:30:00", dt.datetime(2025, 3, 9, 2, 30)),
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2025-02-30 01:00:00", None),
        ("2025-02-29 01:00:00", None),
        ("2025-03-01 24:00:00", None),
        ("2025-03-01 23:59:60", None),
        ("2025-03-01", None),
        ("2025-03-01 10:00:00\n", None),
        ("2025-03-01 10:00:00\r\n", None),
        ("2025-03-01T10:00:00", None),
        (" 2025-03-01 10:00:00 ", None),
        ("2025-03-01 10:00:00.123", None),
        ("1741321047", None),
        ("03/01/2025 10:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_play_time_is_strict(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(play_time("t").alias("ts")).first()["ts"] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), ("12.7", 12), ("5.0", 5), (" 20 ", 20), ("-3.9", -3), ("x", 0), ("n/a", 0),
     ("NaN", 0), ("-", 0), ("", 0), (None, 0), ("Infinity", 0),
     ("12d", 0), ("0x1p3", 0), ("9007199254740993", 9007199254740993), ("1.5e2", 150), (".9", 0), ("12.99999999999999999999", 12)],
)
def test_lenient_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_count("t").alias("n")).first()["n"] == expected


def test_tenth_bucket_is_exact(spark):
    pairs = [(3, 10, 3), (1, 3, 3), (2, 3, 6), (7, 10, 7), (10, 10, 9), (0, 5, 0), (99, 100, 9), (29, 100, 2)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a long, b long")
    got = [r["k"] for r in df.select(tenth_bucket("a", "b").alias("k")).collect()]
    assert got == [k for _, _, k in pairs]


def test_night_window_inclusive(spark):
    df = spark.createDataFrame([(h,) for h in range(24)] + [(None,)], "h int")
    flags = [r["n"] for r in df.select(is_night("h", 0, 4).alias("n")).collect()]
    assert flags[:5] == [True] * 5 and not any(flags[5:24]) and flags[24] is None


def test_best_of_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("u", "Pop", 5), ("u", "Rock", 5), ("u", None, 5), ("v", None, 3), ("v", "Jazz", 2)],
        "k string, g string, n long",
    )
    got = {r["k"]: (r["b"]["g"], r["b"]["n"]) for r in df.groupBy("k").agg(best_of("n", "g").alias("b")).collect()}
    assert got == {"u": ("Rock", 5), "v": (None, 3)}


def test_conform_columns(spark):
    saved = spark.createDataFrame([("a", "Pop", 3)], "user string, genre string, play_count long")
    assert conform_saved_favorites(saved).columns == ["user_id", "genre", "plays"]
    canonical = spark.createDataFrame([("a", "Pop", 3, 9)], "user_id string, genre string, plays long, Count long")
    assert conform_saved_favorites(canonical).first().asDict() == {"user_id": "a", "genre": "Pop", "plays": 3}
    variant = spark.createDataFrame([("a", "Pop", 3)], "UserName string, genre string, PlayCount long")
    assert conform_saved_favorites(variant).first()["plays"] == 3
    with pytest.raises(ValueError):
        conform_columns(spark.createDataFrame([("a",)], "who string"), {"user_id": ("user",)})


def physical_plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_evaluation_in_plans(spark, sf001):
    from encore.plans import jobs

    plan = physical_plan(jobs.user_listening_summary(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf001):
    from encore.plans import jobs

    plan = physical_plan(jobs.song_listener_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(song_id)]" in plan
    assert "ReadSchema: struct<user_id:string,song_id:string>" in plan


def test_conform_saved_night_variants(spark):
    from encore.operators import night_profile_from_saved

    # Made-up saved tables with the count under different names.
    counted = spark.createDataFrame([("a", "3", 10)], "user string, night_count string, total_play_count long")
    row = night_profile_from_saved(conform_saved_night(counted)).first()
    assert (row["user_id"], row["night_play_count"], row["night_play_proportion"]) == ("a", 3, 0.3)
    bare = spark.createDataFrame([("b", 2.7)], "user_id string, count double")
    row = night_profile_from_saved(conform_saved_night(bare)).first()
    assert (row["night_play_count"], row["night_play_proportion"]) == (2, 0.0)
    nothing = spark.createDataFrame([("c",)], "user_id string")
    assert night_profile_from_saved(conform_saved_night(nothing)).first()["night_play_count"] == 0


def test_plays_meet_the_catalog_and_are_counted_in_the_same_task(spark, sf001):
    from encore.plans import jobs

    plan = physical_plan(jobs.genre_loyalty_scores(spark, sf001))
    tree = plan.split("\n\n")[0].splitlines()
    join = next(i for i, line in enumerate(tree) if "Join LeftOuter" in line)
    above = [line for line in tree[:join] if "HashAggregate" in line or "Exchange" in line]
    assert "HashAggregate" in above[-1]
    assert not any("HashAggregate" in line for line in tree[join + 1 : join + 3])


@pytest.mark.parametrize(
    "name",
    ["genre_loyalty_scores", "night_play_proportions", "user_night_profile", "user_listening_summary", "loyalty_vs_night", "genre_summary", "night_owl_favorite_genres"],
)
def test_per_user_analyses_scan_the_log_once(spark, sf001, name):
    from encore.plans import jobs

    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    details = [d.strip() for d in plan.split("\n\n")[1:] if d.strip()]
    scanned = [d for d in details if "Scan parquet" in d.splitlines()[0]]
    assert sum("listens.parquet" in d for d in scanned) == 1


def test_bucketed_catalog_is_joined_without_shuffling_it(spark, sf001):
    import uuid

    from encore.operators.catalog import bucketed_copies, with_copies
    from encore.sources import load

    copies = bucketed_copies(load(spark, sf001, "tracks"), f"encore_test_{uuid.uuid4().hex}", "genre")
    per_song = load(spark, sf001, "listens").groupBy("song_id").count()
    joined = with_copies(per_song, copies)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(joined)
        rows = joined.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tree, *details = [d.strip() for d in plan.split("\n\n") if d.strip()]
    scan = next(d for d in details if d.startswith("(") and "encore_test_" in d.splitlines()[0])
    assert "Bucketed: true" in scan
    assert tree.count("Exchange") == 1  # only the per-song aggregate shuffles
    assert rows == per_song.join(load(spark, sf001, "tracks").select("song_id", "genre").distinct(), "song_id", "left").count()


def test_hot_songs_are_spread_in_the_enrichment_join(spark, sf001):
    from encore.operators import enrich_listens
    from encore.sources import load

    listens, tracks = (load(spark, sf001, name) for name in ("listens", "tracks"))
    plain = enrich_listens(listens, tracks)
    spread = enrich_listens(listens, tracks, plays_per_task=50)
    assert "sequence" in physical_plan(spread) and "rand(" not in physical_plan(spread)
    assert spread.exceptAll(plain).count() == plain.exceptAll(spread).count() == 0


def test_sessions_do_not_depend_on_the_session_time_zone(spark):
    from encore.operators import listening_sessions

    # Made-up plays around the hour that New York skips on this day.
    rows = [("u", "s", f"2025-03-09 {t}:00", 60) for t in ("01:50", "02:10", "02:10", "03:05")]
    listens = spark.createDataFrame(rows, "user_id string, song_id string, timestamp string, duration_sec int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [tuple(r) for r in listening_sessions(listens).collect()] == [("u", 2, 600.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
