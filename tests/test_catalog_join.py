"""The join of plays to the catalog when one song has most plays."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from encore.operators.catalog import bucketed_copies, join_catalog


@pytest.fixture
def shuffled(spark):
    """Joins that shuffle both sides into many partitions, as they do when neither side is small."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def test_hot_song_is_spread_in_counts_per_genre(spark):
    rows = [(f"u{i % 50}", "hot" if i % 3 else None, i) for i in range(3000)]
    plays = spark.createDataFrame(rows, "user_id string, song_id string, duration_sec int")
    catalog = spark.createDataFrame([("hot", "pop"), ("hot", "rock"), ("cold", "pop")], "song_id string, genre string")
    plain, spread = (join_catalog(plays, catalog, plays_per_task=n) for n in (10_000, 100))
    assert plain.count() == 1000 + 2 * 2000
    assert sorted(map(str, plain.collect())) == sorted(map(str, spread.collect()))


def test_no_task_meets_all_plays_of_a_hot_song(shuffled):
    """Nearly all plays are of one song, by one listener and of one length, and agree in all columns."""
    plays = shuffled.range(20_000).selectExpr("'u' AS user_id", "if(id % 10 = 0, concat('s', id), 'hot') AS song_id", "30 AS duration_sec")
    catalog = shuffled.createDataFrame([("hot", "pop"), ("s10", "rock")], "song_id string, genre string")

    def largest(plays_per_task):
        joined = join_catalog(plays, catalog, plays_per_task=plays_per_task)
        return joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert largest(50_000) >= 18_000
    assert largest(200) <= 2_000


def test_bucketed_catalog_has_one_file_per_bucket(shuffled):
    """Every micro-batch opens all files of the catalog, so their number must not grow with the tasks that wrote it."""
    tracks = shuffled.range(2_000).selectExpr("concat('s', id % 1900) AS song_id", "if(id % 3 = 0, 'pop', 'rock') AS genre")
    folder = tempfile.mkdtemp(prefix="encore-catalog-")
    copies = bucketed_copies(tracks, f"encore_test_{uuid.uuid4().hex}", "genre", buckets=4, path=f"{folder}/copies")
    assert len(copies.inputFiles()) == 4
    assert copies.agg(F.sum("copies")).first()[0] == 2_000
