"""From raw documents to token ids: good ones, one of each kind, private data masked, sources mixed.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before
it kept and the folder of the input tables, and works on all of them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import encode_texts
from encore.llm.mixing import mix_sources
from encore.llm.pseudonyms import pseudonymize, secret_key
from encore.llm.quality import quality_verdicts
from encore.llm.shared import table, written
from encore.llm.similar import near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules together take for good."""
    # Other columns may bear the names of measures.
    own = docs.toDF(*(c if c.lower() == "text" else f"own_{c}" for c in docs.columns))
    return quality_verdicts(own).where("kept").select(own.columns).toDF(*docs.columns)


def told_apart(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with a ``doc_id`` that only rows of equal id and text share.

    One text of each id keeps it. Its other texts, and rows without an id, get ids from 2 to the 62nd on.
    """
    text = F.xxhash64("text")
    firsts = docs.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n"), F.min(text).alias("first")).where("n > 1")
    rows = docs.select("doc_id", text.alias("hash"), F.struct(*docs.columns).alias("row")).join(firsts, F.col("doc_id") == F.col("id"), "left")
    fresh = F.shiftrightunsigned(F.xxhash64("doc_id", "hash"), 2) + F.lit(1 << 62)
    keeps = F.col("doc_id").isNotNull() & (F.col("first").isNull() | (F.col("first") == F.col("hash")))
    return rows.select(F.when(keeps, F.col("doc_id").cast("long")).otherwise(fresh).alias("doc_id"), "row")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows without an id take part and come last. Rows that share an id count as one document if
    their texts are equal, otherwise as several.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
        return docs.join(first, "doc_id", "left_semi")
    rows = written(told_apart(docs), "documents-told-apart")
    first = near_duplicates(rows.select("doc_id", F.col("row.text").alias("text"))).where("doc_id = component_id").select("doc_id")
    return rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonymize(docs, secret_key(spark))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its token ids and what they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_private),
    ("source mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
