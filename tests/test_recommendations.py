"""Recommended songs against scores of all songs for all listeners, and against the most played songs."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from encore import operators as op
from encore.sources import load

DAY = "2025-03-25"


def best_songs(plays, tracks, n, random_plays):
    """Scores every open song for every listener."""
    known = defaultdict(Counter)
    for user, song, time in plays:
        if user is not None and time < DAY:
            known[user][song] += 1
    genres = defaultdict(list)
    for song, genre in tracks:
        genres[song].append(genre)
    genre = {song: max((g for g in found if g is not None), default=None) for song, found in genres.items()}
    times = Counter()
    for heard in known.values():
        times.update(heard)
    per_genre, total = Counter(), sum(times[s] for s in genre) or 1
    for song, name in genre.items():
        per_genre[name] += times[song]
    out = {}
    for user, heard in known.items():
        taste = Counter()
        for song, count in heard.items():
            if song in genre:
                taste[genre[song]] += count

        def score(song):
            return taste[genre[song]] * times[song] / max(per_genre[genre[song]], 1) + random_plays * times[song] / total

        ranked = sorted((s for s in genre if s not in heard), key=lambda s: (-round(score(s), 9), -times[s], s))
        out |= {(user, i): song for i, song in enumerate(ranked[:n], 1)}
    return out


def made_up_plays():
    """Made-up listeners, among them one who knows nearly all songs, and a catalog with repeated songs."""
    random = Random(3)
    tracks = [(f"s{i:02}", random.choice(["pop", "rock", "jazz", None])) for i in range(40)] + [("s01", "zouk"), ("s02", "pop"), ("s02", "pop")]
    plays = [(f"u{random.randrange(25)}", f"s{int(random.random() ** 2 * 44):02}", f"2025-03-{random.choice([10, 24, 25, 26])} 10:00:00") for _ in range(400)]
    plays += [("everything", f"s{i:02}", "2025-03-01 00:00:00") for i in range(36)]  # four songs are left
    plays += [("unknown only", None, "2025-03-01 00:00:00"), ("late", "s01", "2025-03-25 00:00:00"), (None, "s01", "2025-03-01 00:00:00")]
    return plays, tracks


def recommended(spark, plays, tracks, **options):
    listens = spark.createDataFrame([(*p, 1) for p in plays], "user_id string, song_id string, timestamp string, duration_sec int")
    catalog = spark.createDataFrame(tracks, "song_id string, genre string")
    return op.song_recommendations(listens, catalog, DAY, n=6, **options)


@pytest.mark.parametrize("plays_per_task", [1_000_000, 20])
def test_best_of_all_open_songs(spark, plays_per_task):
    plays, tracks = made_up_plays()
    got = {(r.user_id, r.rank): r.song_id for r in recommended(spark, plays, tracks, plays_per_task=plays_per_task).collect()}
    assert got == best_songs(plays, tracks, 6, 5)


def test_best_songs_at_later_places(spark):
    plays, tracks = made_up_plays()
    got = {(r.user_id, r.rank): r.song_id for r in recommended(spark, plays, tracks, first_places=4).collect()}
    assert got == best_songs(plays, tracks, 6, 5)


def test_candidates_are_not_shuffled(spark):
    """A listener's candidates, many times the listeners, are reduced to the best before any shuffle."""
    plan = recommended(spark, *made_up_plays())._jdf.queryExecution().executedPlan().toString()
    first = plan[plan.index("BroadcastHashJoin [shelf") :]
    above = plan[: plan.index("BroadcastHashJoin [shelf")]
    assert above.count("Window [row_number()") == 2 and above.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(user_id" in first


def test_more_hits_than_the_most_played_songs(spark, sf01):
    listens, tracks = load(spark, sf01, "listens"), load(spark, sf01, "tracks")
    rows = op.timed_listens(listens).where("user_id IS NOT NULL").selectExpr("user_id", "song_id", f"ts < '{DAY}' AS known").collect()
    known, later, times = defaultdict(set), set(), Counter()
    for r in rows:
        if r.known:
            known[r.user_id].add(r.song_id)
            times[r.song_id] += 1
        else:
            later.add((r.user_id, r.song_id))
    catalog = sorted({r.song_id for r in tracks.select("song_id").collect()}, key=lambda s: (-times[s], s))
    popular = 0
    for user, heard in known.items():
        unheard = (s for s in catalog if s not in heard)
        popular += sum((user, s) in later for s, _ in zip(unheard, range(10), strict=False))
    got = op.song_recommendations(listens, tracks, DAY).collect()
    assert len(got) == 10 * len(known)
    assert all(r.song_id not in known[r.user_id] for r in got)
    assert len(known) >= 1000
    assert sum((r.user_id, r.song_id) in later for r in got) >= 1.05 * popular
