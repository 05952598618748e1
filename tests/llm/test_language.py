"""Language identification: exact gradients, held-out accuracy, odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from encore.llm.language import Network, document_languages, identify_languages, labelled_sample, train


def test_backpropagation_equals_small_differences():
    draw = np.random.default_rng(0)
    network = Network.fresh(["a", "b", "c"], 4, draw)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    data, wanted = draw.integers(97, 100, (4, 6)), draw.integers(0, 3, 4)
    _, found = network.gradients(data, wanted)
    for name, gradient in found.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-3, -2e-3):
            network.weights[name][at] += step
            losses.append(network.gradients(data, wanted)[0])
        network.weights[name][at] += 1e-3
        assert np.isclose((losses[0] - losses[1]) / 2e-3, gradient[at], rtol=1e-3)


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, sf01).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_no_training_rows(spark):
    texts = [None, "", " 12 !? ", "der die das und nicht", "x" * 9000, "the cat and the dog", "ß", "привет", "½ ² ①"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("SCORE", F.lit("kept out"))
    network = train(["der die das nicht und"] * 3 + ["the cat of and the dog"] * 3, ["de"] * 3 + ["en"] * 3, steps=60)
    got = [r.lang_pred for r in identify_languages(docs, network).orderBy("doc_id").collect()]
    assert got[:4] == ["und", "und", "und", "de"] and got[5] == "en" and "und" not in got[4:8] and got[8] == "und"
    assert labelled_sample(docs.selectExpr("*", "CAST(NULL AS string) AS lang")) == ([], [])
    assert {r.lang_pred for r in identify_languages(docs, train([], [])).collect()} == {"und"}


def test_training_words_come_from_whole_texts(spark):
    text = " ".join(f"word{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text, "en"), (2, "short one", "en"), (3, "y" * 50_000, "de")], "doc_id long, text string, lang string")
    (endless, long, short), langs = labelled_sample(docs, size=10_000)
    assert langs == ["de", "en", "en"] and short == "short one" or long == "short one"
    found = np.array([int(w[4:]) for w in max(long, short, key=len).split()])
    assert 500 < len(found) < 3000 and found.min() < 1000 and found.max() > 19_000
    assert 3000 < len(endless) < 20_000
