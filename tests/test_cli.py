"""The command line: generate a synthetic CSV log, then run the report and charts over it."""

from __future__ import annotations

import os
import tempfile

from encore.__main__ import main
from encore.plans import ANALYSIS_FOLDERS
from tests.conftest import normalized


def test_generate_then_report_over_csv(spark):
    root = tempfile.mkdtemp(prefix="encore-cli-")
    assert main(["generate", "--out", f"{root}/gen", "--plays", "3000", "--seed", "4"]) == 0
    logs, songs = f"{root}/gen/listening_logs", f"{root}/gen/songs_metadata"
    assert main(["report", "--listens", logs, "--tracks", songs, "--format", "csv", "--out", f"{root}/out"]) == 0
    assert sorted(os.listdir(f"{root}/out")) == sorted(ANALYSIS_FOLDERS)
    favorites = spark.read.option("header", True).csv(f"{root}/out/user_favorite_genres")
    assert favorites.count() == 100
    song_rows = spark.read.option("header", True).csv(f"{root}/out/avg_listen_time_per_song")
    assert sum(int(r["play_count"]) for r in song_rows.collect()) == 3000
    assert main([
        "charts", "--listens", logs, "--favorites", f"{root}/out/user_favorite_genres",
        "--format", "csv", "--out", f"{root}/charts",
    ]) == 0
    hours = spark.read.option("header", True).csv(f"{root}/charts/hour_of_day_histogram")
    assert hours.count() == 24 and sum(int(r["listens"]) for r in hours.collect()) == 3000


def test_stream_jobs_run_once(spark, sf001):
    import uuid

    from pyspark.sql import functions as F

    from encore import operators as op
    from encore import streaming as st
    from encore.sources import load, table_path

    root = tempfile.mkdtemp(prefix="encore-cli-stream-")
    plays = load(spark, sf001, "listens")
    plays.write.parquet(f"{root}/landing")
    assert main([
        "stream", "alerts", "--landing", f"{root}/landing", "--out", f"{root}/alerts",
        "--checkpoint", f"{root}/ckpt-alerts", "--once",
    ]) == 0
    owls = op.night_play_counts(plays).where(F.col("user_id").isNotNull() & (F.col("night_play_count") >= 10))
    assert st.read_night_owl_alerts(spark, f"{root}/alerts").count() == owls.count()
    assert main([
        "stream", "taste", "--landing", f"{root}/landing", "--out", f"{root}/taste",
        "--checkpoint", f"{root}/ckpt-taste", "--tracks", table_path(sf001, "tracks"),
        "--catalog-table", f"encore_cli_{uuid.uuid4().hex}", "--once",
    ]) == 0
    favorites = st.read_favorite_genres(spark, f"{root}/taste")
    expected = op.user_favorite_genres(plays, load(spark, sf001, "tracks"))
    assert normalized(favorites.collect()) == normalized(expected.collect())
