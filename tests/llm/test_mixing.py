"""Shares of sources after mixing, and the distribution of counts."""

import math
from collections import Counter

from pyspark.sql import functions as F

from encore.llm.mixing import mix_sources, poisson_steps


def docs(spark, n=6000):
    source = F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 50 == 1, "small").when(F.col("id") % 7 == 0, None).otherwise("rest")
    return spark.range(n).select(F.col("id").alias("doc_id"), source.alias("source"), F.lit("text").alias("text"), F.lit(1).alias("steps"))


def test_shares_follow_the_weights(spark):
    rows = docs(spark)
    mixed = mix_sources(rows, {"big": 1, "small": 2, "unknown": 5}, size=2.0)
    assert mixed.columns == rows.columns
    counts = Counter(r.source for r in mixed.collect())
    assert set(counts) == {"big", "small"}
    assert abs(sum(counts.values()) - 12000 * 3 / 3) < 500 and abs(counts["small"] / counts["big"] - 2) < 0.15


def test_default_evens_out_and_repeats_each_run(spark):
    rows = docs(spark)
    one, two = (sorted(r.doc_id for r in mix_sources(rows.repartition(n)).collect()) for n in (3, 7))
    assert one == two and abs(len(one) - 6000) < 400
    assert [r.doc_id for r in mix_sources(rows).limit(50).collect()] != one[:50]
    same = mix_sources(rows, evenness=0.0).groupBy("source").count().collect()
    assert {r.source for r in same} == {"big", "small", "rest", None}


def test_counts_are_poisson(spark):
    steps = spark.range(1).select(poisson_steps(F.lit(2.5)).alias("s")).first().s
    want = 0.0
    for k, got in enumerate(steps[:20]):
        want += math.exp(-2.5) * 2.5**k / math.factorial(k)
        assert math.isclose(got, want, rel_tol=1e-12)
    rows = docs(spark).where("source = 'small'")
    times = Counter(r.doc_id for r in mix_sources(rows, size=100.0).collect())
    mean = sum(times.values()) / len(times)
    spread = sum((x - mean) ** 2 for x in times.values()) / len(times)
    assert abs(mean - 100) < 5 and 60 < spread < 150


def test_no_rows_and_null_texts(spark):
    assert mix_sources(docs(spark).limit(0)).count() == 0
    odd = spark.createDataFrame([(None, None, None)] * 40 + [(1, "", "s")], "doc_id long, text string, source string")
    assert mix_sources(odd, size=5.0).count() > 0
