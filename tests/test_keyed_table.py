"""Keyed tables: latest row per key, NULL keys, replays and compaction."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

from encore.streaming.keyed_table import KeyedTable, add_counts
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType())])


def test_upserts_replays_and_compaction(spark):
    table = KeyedTable(os.path.join(tempfile.mkdtemp(prefix="encore-keyed-"), "t"), ["k"], SCHEMA, compact_every=2)
    expected: dict = {}
    batches = [
        [("a", 1), (None, 5)],
        [("b", 2)],
        [("a", 3)],          # batch 2 is a snapshot
        [("c", 4), (None, 6)],
        [("b", 7)],          # batch 4 is a snapshot
        [("d", 8)],
    ]
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, SCHEMA)
        table.upsert(df, batch_id)
        table.upsert(df, batch_id)  # a replayed batch rewrites the same folder
        expected.update(dict(rows))
        got = {r["k"]: r["v"] for r in table.read(spark).collect()}
        assert got == expected
    before_three = {r["k"]: r["v"] for r in table.read(spark, before=3).collect()}
    assert before_three == {"a": 3, None: 5, "b": 2}
    assert table.changes(spark).select("batch_id").distinct().count() == 2
    # Replays added attempts instead of replacing files: each batch has two folders.
    assert len(glob.glob(os.path.join(table.path, "batch_id=0", "attempt=*"))) == 2


def test_added_counts_across_replays_and_snapshots(spark):
    table = KeyedTable(os.path.join(tempfile.mkdtemp(prefix="encore-keyed-"), "t"), ["k"], SCHEMA, compact_every=2)
    expected: Counter = Counter()
    for batch_id, rows in enumerate([{"a": 1, None: 5}, {"b": 2, "a": 1}, {"a": 3}, {None: 4, "c": 1}]):
        delta = spark.createDataFrame(list(rows.items()), SCHEMA)
        table.add(delta, batch_id).unpersist()
        current = table.add(delta, batch_id)  # a replayed batch counts once
        expected.update(rows)
        assert {r["k"]: (r["v"], r["changed"]) for r in current.collect()} == {k: (v, k in rows) for k, v in expected.items()}
        assert {r["k"]: r["v"] for r in table.read(spark).collect()} == expected
        current.unpersist()


def test_a_commit_keeps_cached_rows(spark):
    """Rows read from the table and cached are not computed again because a batch was committed."""
    table = KeyedTable(os.path.join(tempfile.mkdtemp(prefix="encore-keyed-"), "t"), ["k"], SCHEMA)
    table.upsert(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    before = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    rows = table.read(spark).persist()
    rows.count()
    cached = set(spark.sparkContext._jsc.getPersistentRDDs().keySet()) - before
    table.upsert(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert cached and cached <= set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    rows.unpersist()


def test_add_counts_merges_null_keys(spark):
    schema = StructType([StructField("u", StringType()), StructField("g", StringType()), StructField("n", LongType())])
    previous = spark.createDataFrame([("x", None, 2), (None, "Pop", 1), ("y", "Rock", 9)], schema)
    delta = spark.createDataFrame([("x", None, 3), (None, "Pop", 1), ("z", "Jazz", 1)], schema)
    got = {(r["u"], r["g"]): r["n"] for r in add_counts(previous, delta, ["u", "g"], ["n"]).collect()}
    assert got == {("x", None): 5, (None, "Pop"): 2, ("z", "Jazz"): 1}
