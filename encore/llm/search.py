"""Exact top-k search by inner product, scored term by term.

Vectors become rows of integers; a dimension is a term, and its non-zero entries in a block
of candidates are its postings. For a block of queries, each term's postings are scattered,
times the queries' weights, into one dense array of scores. The best of a block are picked by
partition selection, and the few picks of all blocks are merged. Queries and candidates are
both cut into blocks of bounded size, so that neither side is ever whole in one place.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.shared import table

CANDIDATES, QUERIES = 8192, 2048  # rows of a block, on average
_AT_ONCE = 256  # queries scored together: the scores take 256 x 8192 x 8 bytes


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer arrays, gathered term by term."""
    out = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        rows, weights = np.flatnonzero(candidates[:, term]), queries[:, term]
        asked = np.flatnonzero(weights)
        if len(rows) == len(candidates) and len(asked) == len(queries):
            out += np.multiply.outer(weights, candidates[:, term])
        elif len(rows) and len(asked):
            out[np.ix_(asked, rows)] += np.multiply.outer(weights[asked], candidates[rows, term])
    return out


def best(found: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, ties to the first column, in no order."""
    n = found.shape[1]
    if n <= k:
        return np.tile(np.arange(n), (len(found), 1))
    least = np.partition(found, n - k, axis=1)[:, n - k, None]
    higher, level = found > least, found == least
    level &= level.cumsum(1) <= k - higher.sum(1, keepdims=True)
    return np.nonzero(higher | level)[1].reshape(-1, k)


def _matrix(vectors: pd.Series) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def top_inner_products(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query, the k other vectors of highest inner product: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Each component x
    counts as floor(scale * x). Rows whose id is divisible by ``every`` are the queries, every
    row is a candidate for all queries but its own. Ties go to the smaller id. Rows take no part
    whose id or vector is null or whose vector holds a null, NaN or infinite component. Rows that repeat an id count
    as one, with the smallest vector. Shorter vectors count as filled up with zeros. A query
    without other vectors has no rows. Scores must fit in 63 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), whole.alias("v")).groupBy("id").agg(F.min("v").alias("v"))
    asked = F.col("id") % every == 0
    n, n_asked = vectors.agg(F.count("vec_id"), F.count_if(F.col("vec_id") % every == 0)).first()
    blocks, query_blocks = -(-n // CANDIDATES) or 1, -(-n_asked // QUERIES) or 1

    def spread(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    left = rows.where(asked).withColumn("q", own(query_blocks)).withColumn("c", spread(blocks))
    right = rows.withColumn("c", own(blocks)).withColumn("q", spread(query_blocks))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id")
        ids, matrix = candidates.id.to_numpy(), _matrix(candidates.v)
        out: list[pd.DataFrame] = []
        for at in range(0, len(queries) if len(ids) else 0, _AT_ONCE):
            some = queries.iloc[at : at + _AT_ONCE]
            found = scores(_matrix(some.v), matrix)
            picked = best(found, k + 1)  # one more, as the query itself can be among them
            out.append(pd.DataFrame({"query_id": np.repeat(some.id.to_numpy(), picked.shape[1]), "vec_id": ids[picked].ravel(), "score": np.take_along_axis(found, picked, 1).ravel()}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.where("query_id != vec_id").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_inner_products(table(spark, folder, "embeddings"))
