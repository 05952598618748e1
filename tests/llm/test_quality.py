"""Text measures against plain Python, and what the votes decide."""

import re
from collections import Counter

import numpy as np

from encore.llm.quality import RULES, posteriors, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "a", "é è\x85ü", "a b c a b c a", "x\n\nx\n x\nx \ny\r\ny", "#$ %% ||| <b> & *\n", "a b a b a b", "ß　ß ß\x0bß", "end\n", "\nend", "one\ntwo\none", "w " * 5000]


def plain(text):
    found = WORD.findall(text or "")
    three = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    many = Counter(three)
    covered = {i + k for i, w in enumerate(three) if many[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(found) < 50 or 100 * len(covered) > 50 * len(found)
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_plain_python(spark):
    texts = [*ODD, " ".join(f"w{i % 70}" for i in range(90)), " ".join(f"w{i}" for i in range(60)), *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumnRenamed("doc_id", "Kept")
    rows = quality_verdicts(docs.selectExpr("Kept as id", "text", "'x' as good", "1 as N_words")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(r.text), r.text
        assert not (r.kept and r.base_failed)


def test_clean_text_stays_and_junk_goes(spark):
    # Invented texts: plain sentences, shouting, and words cut up by symbols.
    clean = [" ".join(f"word{i * k % 97} of" for i in range(60)) for k in range(1, 40)]
    junk = [" ".join(f"WORD{i * k % 97}!! |" for i in range(60)) for k in range(1, 12)]
    docs = spark.createDataFrame([(t, i < len(clean)) for i, t in enumerate(clean + junk)], "text string, clean boolean")
    assert all(r.kept == r.clean for r in quality_verdicts(docs).collect())
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_expectation_maximisation_discounts_a_rule_that_guesses():
    draw = np.random.default_rng(1)
    truth = draw.random(20000) < 0.8
    right = [0.95, 0.9, 0.9, 0.85, 0.9, 0.5]  # how often each rule votes for the truth
    votes = sum(np.where(draw.random(20000) < p, truth, ~truth) * 2 * 3 ** (len(RULES) - 1 - k) for k, p in enumerate(right))
    seen, number, count = np.unique(votes, return_inverse=True, return_counts=True)
    assert ((posteriors(seen, count)[number] >= 0.5) == truth).mean() > 0.97
