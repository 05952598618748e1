"""Generated plays and catalogs: domains, reproducibility and a full analysis over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore import operators as op
from encore.sources.synthetic import GENRES, MOODS, generate_plays, generate_songs


def test_same_rows_for_any_partitioning(spark):
    a = generate_plays(spark, n=2000, seed=7, partitions=1)
    b = generate_plays(spark, n=2000, seed=7, partitions=13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert generate_plays(spark, n=2000, seed=8).exceptAll(a).count() > 0


def test_play_domains(spark):
    plays = generate_plays(spark, n=5000, users=100, songs=50, seed=1)
    stats = plays.agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("song_id").alias("songs"),
        F.min("duration_sec").alias("dmin"),
        F.max("duration_sec").alias("dmax"),
        F.min("timestamp").alias("tmin"),
        F.max("timestamp").alias("tmax"),
    ).first()
    assert stats["users"] == 100 and stats["songs"] == 50
    assert 30 <= stats["dmin"] and stats["dmax"] <= 300
    assert "2025-03-01 00:00:00" <= stats["tmin"] and stats["tmax"] <= "2025-03-28 00:00:00"
    assert plays.where(~F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")).count() == 0


def test_song_domains(spark):
    songs = generate_songs(spark, n=50, artists=20, seed=3)
    rows = songs.collect()
    assert [r["song_id"] for r in rows] == [f"song_{i}" for i in range(1, 51)]
    assert all(r["title"] == f"Title_{r['song_id']}" for r in rows)
    assert {r["genre"] for r in rows} <= set(GENRES) and {r["mood"] for r in rows} <= set(MOODS)
    assert all(1 <= int(r["artist"].split("_")[1]) <= 20 for r in rows)


def test_generated_log_runs_through_the_analysis(spark):
    plays = generate_plays(spark, n=5000, seed=2).withColumn(
        "received_at", F.lit(dt.datetime(2025, 4, 1)).cast("timestamp_ntz")
    )
    songs = generate_songs(spark, seed=2)
    scores = op.genre_loyalty_scores(plays, songs)
    assert scores.count() == 100
    assert scores.agg(F.sum("total_plays")).first()[0] == 5000
    night = op.night_play_counts(plays).agg(F.sum("night_play_count")).first()[0]
    assert 800 < night < 1300  # about 5/24 of 5000
