"""Recordings of the catalog against a comparison of all rows with all."""

from __future__ import annotations

import random
from functools import cache

from encore import operators as op
from encore.operators.recordings import alike_texts
from encore.sources import load


@cache
def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def alike(a: str, b: str) -> bool:
    short = min(len(a), len(b))
    steps = 0 if short < 5 else 1 if short < 10 else 2
    return bool(a and b) and abs(len(a) - len(b)) <= steps and distance(a, b) <= steps


def plain(text: str | None) -> str:
    return "".join((text or "").lower().split())


def recordings(rows: list[tuple[str, str | None, str | None]]) -> set[tuple[str, str, int]]:
    names = sorted({(song, plain(title), plain(artist)) for song, title, artist in rows})
    label = {song: song for song, *_ in names}
    for i, (song, title, artist) in enumerate(names):
        for other, title2, artist2 in names[:i]:
            if label[song] != label[other] and alike(title, title2) and alike(artist, artist2):
                low, high = sorted((label[song], label[other]))
                label = {s: low if x == high else x for s, x in label.items()}
    found = list(label.values())
    return {(song, x, found.count(x)) for song, x in label.items()}


def changed(text: str, draw: random.Random) -> str:
    at = draw.randrange(len(text) + 1)
    return text[:at] + draw.choice(["", "a", "é", " ", "　"]) + text[at + draw.randrange(2) :]


def test_alike_texts_are_all_found(spark):
    draw = random.Random(3)
    texts = {"".join(draw.choice("ab😀") for _ in range(draw.randrange(1, 13))) for _ in range(300)}
    got = {tuple(r) for r in alike_texts(spark.createDataFrame([(t,) for t in [*texts, None]], "text string")).collect()}
    assert got == {(a, b) for a in texts for b in texts if a == b or alike(a, b)}


def test_misspelt_songs(spark):
    draw = random.Random(4)
    titles = ["Long Way Home", "Blue", "Sunrise", "Night Drive Part 1", "Night Drive Part 22", "B", "", None, "x" * 90]
    artists = ["The Vilus", "Ana", "Ba Kami", None]
    rows = []
    for i in range(200):
        title, artist = draw.choice(titles), draw.choice(artists)
        for _ in range(draw.randrange(4)):
            title, artist = title and changed(title, draw), artist and (changed(artist, draw) if draw.random() < 0.3 else artist)
        rows.append((f"song_{draw.randrange(150)}" if i % 9 == 0 else f"song_{i}", title, artist))
    tracks = spark.createDataFrame(rows, "song_id string, title string, artist string")
    assert {tuple(r) for r in op.similar_catalog_songs(tracks).collect()} == recordings(rows)
    assert op.similar_catalog_songs(tracks.limit(0)).collect() == []


def test_given_catalog(spark, sf01):
    tracks = load(spark, sf01, "tracks")
    rows = [tuple(r) for r in tracks.select("song_id", "title", "artist").collect()]
    assert {tuple(r) for r in op.similar_catalog_songs(tracks).collect()} == recordings(rows)
