"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes for good or bad, or abstains. No rule
is trusted by itself: expectation maximisation over the votes of the whole corpus estimates
how often each rule is right, and a document is kept when its posterior probability of
being good is at least a half. A few hard limits reject a text whatever the votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import added, table
from encore.llm.text import append_columns, mix, per_row, sliced, windows, word_hashes, words

#: Measure, then the bounds of a vote: at most ``good`` votes good, at least ``bad`` votes bad.
RULES = (
    ("symbols per word", 0.05, 0.2),
    ("share of words in repeated phrases", 0.15, 0.35),
    ("share of repeated lines", 0.1, 0.4),
    ("share of upper-case letters", 0.25, 0.6),
    ("exclamation and question marks per word", 0.1, 0.4),
    ("distance of the mean word length from 6", 3.5, 7.0),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
_MIN_WORDS, _MAX_REPEATED = 50, 50  # words; percent of words in repeated phrases


def _set(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_SYMBOLS, _MARKS = _set("#*$%&|<>"), _set("!?")
_UPPER, _LETTERS = _set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, hash): whether it occurs more than once, and whether it occurred before."""
    _, first, number, count = np.unique(hashes ^ mix(rows.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    return count[number] > 1, first[number] < np.arange(len(rows))


def measure(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns of MEASURES for each text, and its votes as one number in base 3 (0 bad, 1 none, 2 good)."""
    w = words(texts)
    n, rows = w.counts, len(texts)
    hashes = w.hashes()
    phrases, at = windows(hashes, w.first, 3)
    repeated, _ = _repeats(w.row[at], phrases)
    cover = np.zeros(len(hashes) + 1, np.int64)
    for step in range(3):
        cover[at[repeated] + step] = 1
    n_repeat = per_row(cover[:-1], w.first)

    letters = np.zeros(len(w.data) + 1, np.int64)  # code points in words begin with a byte that continues none
    np.cumsum((w.data & 0xC0) != 0x80, out=letters[1:])
    length = np.zeros(len(hashes) + 1, np.int64)
    np.cumsum(letters[w.ends] - letters[w.starts], out=length[1:])
    word_chars = length[w.first[1:]] - length[w.first[:-1]]

    starts = np.union1d(w.offsets[:-1], np.flatnonzero(w.data == 0x0A) + 1)
    starts = starts[starts < len(w.data)]
    ends = np.append(starts[1:], len(w.data))
    row = np.searchsorted(w.offsets, starts, "right") - 1
    ends = ends - (w.data[ends - 1] == 0x0A) if len(ends) else ends
    full = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends, row = starts[full], ends[full], row[full]
    _, before = _repeats(row, word_hashes(mix(np.arange(1, 257, dtype=np.uint64))[w.data], starts, ends))
    lines, n_dup = np.bincount(row, minlength=rows), np.bincount(row[before], minlength=rows)

    def count(which: np.ndarray) -> np.ndarray:
        return per_row(which[w.data], w.offsets)

    n_symbols = count(_SYMBOLS)
    some = np.maximum(n, 1)
    shares = (n_symbols / some, n_repeat / some, n_dup / np.maximum(lines, 1), count(_UPPER) / np.maximum(count(_LETTERS), 1), count(_MARKS) / some, np.abs(word_chars / some - 6))
    votes = np.zeros(rows, np.int64)
    for (_, good, bad), share in zip(RULES, shares, strict=True):
        votes = votes * 3 + np.where(share <= good, 2, np.where(share >= bad, 0, 1))
    failed = (n < _MIN_WORDS) | (100 * n_repeat > _MAX_REPEATED * n)
    return [n, word_chars, n_symbols, n_dup.astype(np.int64), n_repeat, failed], votes


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of being good for each pattern of votes, given how many documents have it.

    A rule that votes is right at one rate for good documents and at another for bad ones,
    whatever the other rules say; abstaining tells nothing. A rule that votes alike for both
    kinds thus loses all weight. To begin with, documents that a rule calls bad are taken for
    likely bad, the others for likely good.
    """
    cast = votes[:, None] // 3 ** np.arange(len(RULES))[::-1] % 3
    bad, fine = (cast == 0).astype(float), (cast == 2).astype(float)
    good = np.where(bad.any(1), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        for sign, part in ((1, counts * good), (-1, counts * (1 - good))):
            rate = (part @ bad + 0.5) / (part @ (bad + fine) + 1)
            odds = odds + sign * (bad @ np.log(rate) + fine @ np.log(1 - rate))
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return good


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with the measures of its text, ``good`` and ``kept``.

    ``docs`` needs a column ``text``; columns that bear a name of the result are replaced.
    A null text counts as empty and fails the hard limits, as does one under 50 words or
    with over half of its words in repeated phrases. Equal texts get equal verdicts, and a
    table without rows gives none. The texts are read twice, once to count how often each
    pattern of votes occurs; only those counts, at most 3 to the number of rules, reach the
    driver.
    """
    docs = docs.drop(*MEASURES, "good", "kept")

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 ** len(RULES), np.int64)
        for batch in sliced(batches, "text"):
            values, votes = measure(batch.column(0))
            total += np.bincount(votes[~values[-1]], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["votes", "n"])

    found = docs.select("text").mapInArrow(patterns, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas().sort_values("votes")
    chance = np.full(3 ** len(RULES), 0.5)
    if len(found):
        chance[found.votes.to_numpy(np.int64)] = posteriors(found.votes.to_numpy(np.int64), found.n.to_numpy(float))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            values, votes = measure(batch.column("text"))
            good = chance[votes]
            yield append_columns(batch, [*MEASURES, "good", "kept"], [*values, good, ~values[-1] & (good >= 0.5)])

    return docs.mapInArrow(judge, added(docs, f"{_COLUMNS}, good double, kept boolean"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality_verdicts(docs).select("doc_id", *MEASURES[:5], "base_failed", "kept", "good")
