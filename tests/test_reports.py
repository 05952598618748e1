"""Report jobs and CSV I/O: folders, headers, overwrite, empty results, saved parts."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from encore import operators as op
from encore.params import AnalysisParams
from encore.plans import ANALYSIS_FOLDERS, analysis_report, chart_data_report, clean_listens, read_quarantine
from encore.sources import conform_saved_favorites, load, read_saved_parts, schemas, table_path, write_csv

HEADERS = {
    "user_favorite_genres": "user_id,genre,plays",
    "avg_listen_time_per_song": "song_id,title,artist,avg_duration_sec,play_count",
    "genre_loyalty_scores_all": "user_id,top_genre,top_genre_plays,total_plays,loyalty_score",
    "genre_loyalty_scores_above_0_8": "user_id,top_genre,top_genre_plays,total_plays,loyalty_score",
    "night_owl_users_by_count": "user_id,night_play_count",
    "night_owl_users_by_proportion": "user_id,night_play_count,total_play_count,night_play_proportion",
}


def first_lines(folder: str) -> set[str]:
    lines = set()
    for part in glob.glob(os.path.join(folder, "part-*.csv")):
        with open(part, encoding="utf-8") as f:
            lines.add(f.readline().rstrip("\n"))
    return lines


def test_analysis_report_writes_six_headered_folders(spark, sf001):
    out = tempfile.mkdtemp(prefix="encore-report-")
    params = AnalysisParams(loyalty_min=1.0)  # nobody scores strictly above 1: empty result
    result = analysis_report(
        spark, table_path(sf001, "listens"), table_path(sf001, "tracks"), out, params
    )
    rows = {r["folder"]: r["rows"] for r in result.collect()}
    assert list(rows) == list(ANALYSIS_FOLDERS)
    assert rows["genre_loyalty_scores_above_0_8"] == 0
    for folder, header in HEADERS.items():
        assert first_lines(os.path.join(out, folder)) == {header}
    scores = (
        spark.read.option("header", True).schema(schemas.GENRE_LOYALTY_SCORES)
        .csv(os.path.join(out, "genre_loyalty_scores_all"))
    )
    assert scores.count() == rows["genre_loyalty_scores_all"]
    expected = op.genre_loyalty_scores(load(spark, sf001, "listens"), load(spark, sf001, "tracks"))
    assert scores.exceptAll(expected).count() == 0 and expected.exceptAll(scores).count() == 0
    # Running again replaces every folder rather than adding to it.
    again = analysis_report(spark, table_path(sf001, "listens"), table_path(sf001, "tracks"), out)
    assert {r["folder"]: r["rows"] for r in again.collect()}["user_favorite_genres"] == rows["user_favorite_genres"]
    favorites = spark.read.option("header", True).csv(os.path.join(out, "user_favorite_genres"))
    assert favorites.count() == rows["user_favorite_genres"]


def test_analysis_report_fails_before_writing_on_missing_input(spark, sf001):
    out = tempfile.mkdtemp(prefix="encore-report-")
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        analysis_report(spark, table_path(sf001, "listens"), os.path.join(out, "nope.parquet"), out)
    assert os.listdir(out) == []


def test_csv_keeps_padded_and_null_text(spark):
    out = tempfile.mkdtemp(prefix="encore-csv-")
    df = spark.createDataFrame(
        [("a", "Pop ", 1), ("b", None, 2), ("c", " Rock", 3), ("d", 'say "hi", ok', 4)],
        "user string, genre string, play_count long",
    )
    write_csv(df, os.path.join(out, "t"))
    back = read_saved_parts(spark, os.path.join(out, "t"), schemas.FAV_GENRE_SAVED)
    assert sorted(back.collect()) == sorted(df.collect())


def test_saved_parts_align_by_header_and_skip_strays(spark):
    root = tempfile.mkdtemp(prefix="encore-parts-")
    df = spark.createDataFrame(
        [(f"user_{i}", ["Pop", "Rock", None][i % 3], i) for i in range(30)],
        "user string, genre string, play_count long",
    )
    write_csv(df.where(F.col("play_count") < 10).select("user", "genre", "play_count"), os.path.join(root, "x"))
    write_csv(df.where(F.col("play_count").between(10, 19)).select("play_count", "genre", "user"),
              os.path.join(root, "nested", "y"))
    write_csv(df.where(F.col("play_count") >= 20).select("genre", "user", "play_count"),
              os.path.join(root, "nested", "deeper", "z"))
    # A stray part from another job, made up for the test, with other columns.
    write_csv(spark.createDataFrame([("q", 1)], "owner string, size int"), os.path.join(root, "stray"))
    back = read_saved_parts(spark, root, schemas.FAV_GENRE_SAVED)
    assert back.columns == ["user", "genre", "play_count"]
    assert sorted(back.collect()) == sorted(df.collect())


def test_saved_parts_failures(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_saved_parts(spark, "/nonexistent/encore/parts", schemas.FAV_GENRE_SAVED)
    empty = tempfile.mkdtemp(prefix="encore-parts-")
    with open(os.path.join(empty, "notes.txt"), "w") as f:
        f.write("not a part\n")
    with pytest.raises(FileNotFoundError):
        read_saved_parts(spark, empty, schemas.FAV_GENRE_SAVED)
    stray_only = tempfile.mkdtemp(prefix="encore-parts-")
    write_csv(spark.createDataFrame([("q", 1)], "owner string, size int"), os.path.join(stray_only, "s"))
    with pytest.raises(ValueError):
        read_saved_parts(spark, stray_only, schemas.FAV_GENRE_SAVED)


def test_chart_data_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="encore-charts-")
    saved = load(spark, sf001, "fav_genre_saved")
    result = {r["chart"]: r["rows"] for r in chart_data_report(spark, table_path(sf001, "listens"), saved, out).collect()}
    assert result["hour_of_day_histogram"] == 24
    assert result["top_20_night_owls"] == 20
    assert result["loyalty_vs_night_scatter"] == saved.count()
    assert sorted(os.listdir(out)) == sorted(result)
    plays = load(spark, sf001, "listens")
    profile = op.user_night_profile(plays)
    expected = {
        "hour_of_day_histogram": op.hourly_histogram(plays),
        "night_play_count_histogram": op.night_count_histogram(profile),
        "top_20_night_owls": op.top_night_owls(profile, 20),
        "loyalty_vs_night_scatter": op.loyalty_vs_night(
            op.loyalty_from_favorites(conform_saved_favorites(saved), plays), profile
        ),
    }
    for chart, want in expected.items():
        written = spark.read.option("header", True).schema(want.schema).csv(os.path.join(out, chart))
        assert sorted(written.collect()) == sorted(want.collect()), chart


def test_clean_listens_splits_every_row_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="encore-clean-")
    valid = clean_listens(spark, table_path(sf001, "listens"), out)
    quarantine = read_quarantine(spark, out)
    total = load(spark, sf001, "listens").count()
    assert valid.count() + quarantine.count() == total
    assert valid.where(F.col("ts").isNull()).count() == 0
    assert quarantine.columns == list(schemas.LISTENS.fieldNames())
    assert valid.columns == list(schemas.VALID_LISTENS.fieldNames())
    original = load(spark, sf001, "listens")
    assert quarantine.unionByName(valid.select(*quarantine.columns)).exceptAll(original).count() == 0


def test_chart_data_report_with_saved_loyalty(spark, sf001):
    out = tempfile.mkdtemp(prefix="encore-charts-")
    saved = load(spark, sf001, "fav_genre_saved")
    # A made-up saved loyalty table with variant column names.
    loyalty = spark.createDataFrame([("user_a", 0.5), ("user_b", 0.25)], "UserName string, LoyaltyScore string")
    result = {r["chart"]: r["rows"] for r in chart_data_report(
        spark, table_path(sf001, "listens"), saved, out, loyalty=loyalty
    ).collect()}
    assert result["loyalty_vs_night_scatter"] == 2
    points = spark.read.option("header", True).csv(os.path.join(out, "loyalty_vs_night_scatter"))
    assert sorted((r["user_id"], float(r["loyalty_score"])) for r in points.collect()) == [("user_a", 0.5), ("user_b", 0.25)]


def test_saved_parts_under_a_path_with_special_characters(spark, tmp_path):
    folder = tmp_path / "a b%20[c]"
    folder.mkdir()
    (folder / "part-0 [1].csv").write_text("user,genre,play_count\nu1,Pop,3\n")
    # The folder is found through its parent: a path given by a caller may itself be a pattern.
    assert [tuple(r) for r in read_saved_parts(spark, str(tmp_path)).collect()] == [("u1", "Pop", "3")]
