"""Removing repeated passages against a plain search of all windows."""

import random
import re

from encore.llm.repeats import remove_repeats


def plain(rows, size=50):
    first, split = {}, {}
    for i, text in rows:
        split[i] = found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for k in range(len(found) - size + 1):
            window = tuple(found[k : k + size])
            first[window] = min(first.get(window, i), i)
    out = {}
    for i, found in split.items():
        gone = {k + j for k in range(len(found) - size + 1) if first[tuple(found[k : k + size])] < i for j in range(size)}
        out[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return out


def test_equals_plain_search(spark):
    draw = random.Random(11)

    def some(n, letters="abcdefgh"):
        return [draw.choice(letters) for _ in range(n)]

    shared = [some(n) for n in (49, 50, 51, 60, 90, 200)] + [["a"] * 120, ["a", "b"] * 60, some(130, "ab")]
    rows = []
    for i in range(160):
        parts = [p for _ in range(draw.randrange(4)) for p in (some(draw.randrange(40)), draw.choice(shared)[draw.randrange(3) :])]
        text = draw.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)
        rows.append((i * 3 % 157 + 1000 * (i // 157), text))
    rows += [(5000, None), (5001, ""), (5002, "é " * 60), (5003, "é " * 70), (5004, rows[4][1]), (5005, rows[4][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as name", "1 as n_words").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs).collect()}
    want = plain(rows)
    assert sum(v[1] > 0 for v in want.values()) > 50
    assert got == want


def test_null_and_repeated_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(70))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, "x " + text), (2, "y " + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (1, 0), (2, 70)]
    assert remove_repeats(docs.limit(0)).count() == 0
