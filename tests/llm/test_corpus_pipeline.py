"""Pipeline stages on documents with odd ids and columns, made up for the tests."""

from pyspark.sql import functions as F

from corpus_pipeline import keep_good, keep_one_of_each
from encore.llm.shared import table


def text(name, last="end"):
    return " ".join(f"{name}{i}" for i in range(60)) + f" {last}"


def test_one_of_each_with_missing_and_repeated_ids(spark):
    rows = [(1, text("a")), (1, text("a")), (2, text("a", "other")), (3, text("b")), (3, text("c"))]
    rows += [(None, text("d")), (None, text("d")), (None, text("e")), (None, text("b", "other")), (4, text("f"))]
    found = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(5)), "")
    assert found.columns == ["doc_id", "text", "row"]
    kept = [(r.doc_id, r.text.split()[0]) for r in found.collect()]
    assert len(kept) == 6 and {first for _, first in kept} == {"a0", "b0", "c0", "d0", "e0", "f0"}
    assert {(1, "a0"), (None, "d0"), (None, "e0"), (4, "f0")} < set(kept)


def test_good_documents_keep_columns_named_like_measures(spark, sf001):
    docs = table(spark, sf001, "documents").limit(300).withColumns({"n_words": F.lit("own"), "good": F.lit("own"), "kept": F.lit("own")})
    found = keep_good(spark, docs, "")
    assert found.columns == docs.columns
    assert {(r.n_words, r.good, r.kept) for r in found.collect()} == {("own", "own", "own")}
