"""Mixing sources to target weights by Poisson replication.

Each source gets a rate, the mean number of times that a document of it should appear. A
document's own count is drawn by inverting the Poisson distribution of that rate at a number
hashed from the document and a seed, so every run and every retried task draws the same. Each
document is then repeated by its count, and all copies are shuffled over the whole output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import table, written

#: Rates above this are split into several draws of a lower rate, whose sum has the same distribution.
LARGEST_RATE = 32.0
_STEPS = 128  # the chance of more than 128 at rate 32 is under 1e-35


def poisson_steps(rate: Column) -> Column:
    """Chance of at most 0, 1, 2, ... events at ``rate``, for inverting the distribution."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))

    def step(done: Column, k: Column) -> Column:
        p = done["p"] * rate / k
        return F.struct(p.alias("p"), F.array_append(done["sums"], F.element_at(done["sums"], -1) + p).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), start, step, lambda done: done["sums"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, evenness: float, size: float) -> DataFrame:
    """For each source: its rate in ``draws`` equal parts, and the steps of the distribution of one part."""
    sizes = docs.groupBy("source").agg(F.count("*").cast("double").alias("n"))
    if weights is None:
        wanted = F.pow("n", F.lit(1 - evenness))
    else:
        wanted = F.lit(0.0)
        for source, weight in weights.items():
            wanted = F.when(F.col("source") == source, F.lit(float(weight))).otherwise(wanted)
    sizes = sizes.withColumn("wanted", wanted)
    total = sizes.agg(F.sum("n").alias("all"), F.sum("wanted").alias("weight")).first()
    # A source's share of all copies is its weight; its rate is that many copies over its documents.
    scale = size * (total["all"] or 0) / (total["weight"] or math.inf)
    rate = F.col("wanted") * scale / F.col("n")
    draws = F.greatest(F.ceil(rate / LARGEST_RATE), F.lit(1)).cast("int")
    return sizes.select("source", draws.alias("draws"), poisson_steps(rate / draws).alias("steps"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, evenness: float = 0.3, size: float = 1.0, seed: int = 17) -> DataFrame:
    """``docs`` with each document repeated so that sources have their target weights, in random order.

    ``weights`` gives each source's share of the output (they need not sum to 1); sources not
    named get none. Without it, shares go by a source's documents to the power 1 - ``evenness``:
    0 leaves them as they are, 1 makes them equal. ``size`` is the output's expected number of rows
    over that of ``docs``. A null source is a source of its own, which only the default can name.
    Rows that are equal in number, source and text get the same count; a null or empty text is
    mixed like any other. The columns stay as they are.
    """
    names = docs.columns
    # The rates are a row for each source. As a written table they have a known size: Spark sends them
    # to all tasks if they are small, and otherwise joins by source and splits the large ones.
    rates = written(source_rates(docs, weights, evenness, size), "source-rates")
    rates = rates.select(F.struct("source").alias("_of"), F.struct("draws", "steps").alias("_rate"))
    whole = docs.select(F.struct(*(docs[c] for c in names)).alias("_doc"))
    joined = whole.join(rates, F.struct(F.col("_doc.source")).eqNullSafe(F.col("_of")))

    joined = joined.withColumn("_key", F.xxhash64(F.lit(seed), "_doc.doc_id", "_doc.source", "_doc.text"))

    def drawn(i: Column) -> Column:
        u = (F.pmod(F.xxhash64("_key", i), F.lit(1 << 48)) + F.lit(0.5)) / float(1 << 48)
        return F.size(F.filter(F.col("_rate.steps"), lambda p: p < u))

    count = F.aggregate(F.transform(F.sequence(F.lit(1), F.col("_rate.draws")), drawn), F.lit(0), lambda a, b: a + b)
    copies = joined.withColumn("_count", count).where("_count > 0")
    copies = copies.select("_doc", "_key", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_copy"))
    placed = copies.withColumn("_place", F.xxhash64("_key", "_copy", F.lit("place")))
    return placed.repartition("_place").sortWithinPartitions("_place").select("_doc.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the sizes of their sources evened out by a third."""
    return mix_sources(table(spark, folder, "documents"))
