"""Exact duplicates, whatever the size of a group of copies.

Texts are first merged within each task, then within parts of a digest's rows, and the parts' winners
last. Only digests with more rows than a task's fair share are cut into parts, and there can be no
more of these than tasks. Every merge compares digest and whole text, so two texts are never taken
for one because their digests agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import table, written

_SPACE = r"[\x20\x09-\x0D]+"


def sha256(text: str) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, digest: Callable[[str], Column] = sha256) -> DataFrame:
    """For each row of ``docs`` the equal one that stays: doc_id, keep_id, group_size, kept, digest.

    Texts are equal if they are identical once every run of white space is one blank; a null text
    counts as empty. The row with the smallest ``doc_id`` stays, one of them if rows repeat it; a
    row without an id stays only if none of its equals has one. Other columns are ignored, and a
    table without rows gives none. ``digest`` makes a column from the name of the one with the text.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = docs.count() / tasks + 1
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _SPACE, " ")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("hash", F.xxhash64("text"))
    large = rows.groupBy("hash").agg(F.ceil(F.count("*") / share).alias("parts")).where("parts > 1")

    # The rest of the plan reads each text once and moves it once, less the copies within a task.
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    salted = rows.join(F.broadcast(large), "hash", "left").select("doc_id", "text", digest("text").alias("digest"), part.alias("part"))
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")  # rows without an id come last
    merged = salted.groupBy("digest", "text", "part").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    merged = merged.select("digest", "part", "rows", F.col("rows")[0].alias("first"), F.when(F.col("part").isNotNull(), F.col("text")).alias("text"))
    merged = written(merged, "merged-copies")

    winners = merged.where("part IS NOT NULL").groupBy("digest", "text")
    winners = winners.agg(F.min("first").alias("best"), F.sum(F.size("rows")).alias("all"), F.collect_list(F.struct("part", "first")).alias("of"))
    winners = winners.select("digest", "best", "all", F.inline("of"))
    found = merged.drop("text").join(F.broadcast(winners), ["digest", "part", "first"], "left")
    best = F.coalesce("best", "first")
    found = found.select("digest", best.alias("best"), F.coalesce("all", F.size("rows")).alias("group_size"), F.posexplode("rows").alias("at", "row"))
    kept = (F.col("at") == 0) & (F.col("row") == F.col("best"))
    return found.select("row.doc_id", F.col("best.doc_id").alias("keep_id"), F.col("group_size").cast("long"), kept.alias("kept"), "digest")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return exact_duplicates(table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")
