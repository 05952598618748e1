"""Exact top-k search against a plain double loop."""

import math

from encore.llm.search import top_inner_products


def test_equals_double_loop_with_ties_nulls_and_repeated_rows(spark):
    import random

    draw = random.Random(3)
    rows = [(i, [draw.choice([0.0, 0.1, -0.3, 0.5]) for _ in range(6)]) for i in range(300)]
    rows += [(7, rows[7][1]), (600, None), (601, [0.1, None, 0.2]), (650, [math.nan, 1.0]), (651, [math.inf]), (None, [1.0]), (700, [0.5]), (701, [])]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=50, k=5)
    sound = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and i not in (600, 601, 650, 651)}
    want = set()
    for q in (i for i in sound if i % 50 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(ranked[:5], 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_large_components(spark):
    """Scores near the limit of 63 bits, most of them close together, in a block of several thousand rows."""
    rows = [(i, [30_000.0 * 2**16, 1.0 + i % 7]) for i in range(6000)] + [(6001, [30_001.0 * 2**16, 0.0])]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=3000, k=3, scale=1)
    score = {i: int(v[0]) * int(rows[0][1][0]) + int(v[1]) for i, v in rows}
    want = [(0, r, i, score[i]) for r, i in enumerate((6001, 6, 13), 1)]
    assert sorted(tuple(r) for r in got.collect() if r.query_id == 0) == want


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>, score string"
    assert top_inner_products(spark.createDataFrame([], schema)).count() == 0
    assert top_inner_products(spark.createDataFrame([(0, [1.0], "x")], schema)).count() == 0
    two = spark.createDataFrame([(0, [1.0], "x"), (1, [0.5], None)], schema)
    assert [tuple(r) for r in top_inner_products(two).collect()] == [(0, 1, 1, 256 * 128)]
