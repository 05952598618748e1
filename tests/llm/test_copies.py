"""Exact duplicates against a plain search for the smallest equal row."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.llm.copies import exact_duplicates, sha256


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, ids[0], len(ids), at == 0, digest) for at, i in enumerate(ids)]
    return sorted(out, key=str)


# A third of all rows are copies of one text; some rows repeat an id or have none.
ROWS = (
    [(i, "the same  text\n again" if i % 2 else "the same text again") for i in range(100, 200)]
    + [(i, f"text {i // 3}") for i in range(100)]
    + [(7, "text 2"), (150, "the same text again"), (None, "text 1"), (None, None), (None, ""), (300, " "), (301, "\t\n"), (302, "x" * 300_000)]
    + [(303, "no-break space"), (304, "no-break space"), (305, "Text 1"), (306, "text 1 ")]
)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text).cast("string")], ids=["sha256", "colliding"])
def test_smallest_equal_row_stays(spark, digest):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, digest string, part int").repartition(5)
    got = exact_duplicates(docs, digest)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "digest"]
    want = expected(ROWS)
    assert sorted((tuple(r)[:4] for r in got.collect()), key=str) == sorted((r[:4] for r in want), key=str)
    if digest is sha256:
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
