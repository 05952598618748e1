"""Groups of listeners: planted groups are found, and no better division is near."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from encore import operators as op
from encore.operators.groups import fit_centres, listener_profiles
from encore.sources import load


def test_profile(spark):
    rows = [("a", "s1", "2025-03-01 05:00:00"), ("a", "s1", "2025-03-01 06:00:00"), ("a", "x", "2025-03-01 06:00:00"), ("a", None, "N/A"), (None, "s1", "2025-03-01 06:00:00")]
    tracks = spark.createDataFrame([("s1", "pop"), ("s1", "rock"), ("s2", None)], "song_id string, genre string")
    profiles, genres = listener_profiles(spark.createDataFrame(rows, "user_id string, song_id string, timestamp string"), tracks)
    (row,) = profiles.collect()
    assert genres == [None, "pop", "rock"]
    want = np.zeros(27)
    want[[5, 6, 24, 25, 26]] = 0.4, 0.6, 0.2, 0.4, 0.4
    assert np.allclose(row.profile, want)


def test_groups_of_all_listeners(spark, sf01):
    listens, tracks = load(spark, sf01, "listens"), load(spark, sf01, "tracks")
    found, described = op.listener_groups(listens, tracks, sample=1000)
    group = {r.user_id: r.group_no for r in found.collect()}
    again, _ = op.listener_groups(listens, tracks, sample=1000)
    assert {r.user_id: r.group_no for r in again.collect()} == group

    profiles = {r.user_id: r.profile for r in listener_profiles(listens, tracks)[0].collect()}
    assert group.keys() == profiles.keys()
    rows, own = np.array(list(profiles.values())), np.array([group[u] for u in profiles]) - 1
    sizes = np.bincount(own, minlength=8)
    assert len(sizes) == 8 and sizes.min() > 0 and (np.diff(sizes) <= 0).all()
    means = np.array([rows[own == i].mean(0) for i in range(8)])
    distances = ((rows[:, None] - means) ** 2).sum(2)
    assert (distances.argmin(1) == own).mean() >= 0.99
    # Centres fitted to all listeners from many more starts.
    best = ((rows[:, None] - fit_centres(rows, 8, starts=60, seed=1)) ** 2).sum(2).min(1).sum()
    assert distances[np.arange(len(own)), own].sum() <= 1.05 * best

    told = described.orderBy("group_no").collect()
    assert [r.listeners for r in told] == sizes.tolist()
    assert np.allclose([[*r.hours, *(g.share for g in r.genres)] for r in told], means)


def test_few_listeners(spark):
    tracks = spark.createDataFrame([("s1", "pop")], "song_id string, genre string")
    rows = [(u, "s1", f"2025-03-01 0{h}:00:00") for u, h in (("a", 1), ("b", 1), ("c", 2))]
    schema = "user_id string, song_id string, timestamp string"
    found = defaultdict(set)
    for r in op.listener_groups(spark.createDataFrame(rows, schema), tracks)[0].collect():
        found[r.group_no].add(r.user_id)
    assert found == {1: {"a", "b"}, 2: {"c"}}
    assert op.listener_groups(spark.createDataFrame([], schema), tracks)[0].collect() == []
