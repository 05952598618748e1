"""Long passages that repeat across documents, found by recompression.

Recompression shortens a text round by round: runs of one symbol get a name, then neighbours do,
where a coin that depends on the symbol alone makes the first a left and the second a right half.
Names are hashes of what they stand for, so the whole corpus names alike without a word between
tasks, and equal passages end up with the same symbols inside, whatever surrounds them.

Every window of 50 words picks one of the high-level symbols that its own words determine. Windows
that are equal pick the same one, with the same words around it that determine it, so only passages
around symbols that several documents share need a closer look. Consecutive windows with the same pick are compared at once; single windows
are compared only where that leaves a doubt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import likely_in, table, written
from encore.llm.text import append_columns, gather, mix, sliced, span_hashes, windows, words

WINDOW = 50
ROUNDS = 2


@dataclass
class Symbols:
    """Symbols of some texts in order; all places are numbers of words.

    A symbol is the same wherever the words from ``since`` to ``until`` are. Places before and
    after its text stand for symbols that depend on where the text begins or ends.
    """

    name: np.ndarray
    row: np.ndarray
    since: np.ndarray
    until: np.ndarray

    def runs(self) -> Symbols:
        """Name each run of one symbol."""
        new = np.ones(len(self.name), bool)
        new[1:] = (self.name[1:] != self.name[:-1]) | (self.row[1:] != self.row[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1
        count = (last - first + 1).astype(np.uint64)
        name = np.where(count > 1, mix(self.name[first] + count * np.uint64(0xA0761D6478BD642F)), self.name[first])
        before, after = self._around(first, last)
        return Symbols(name, self.row[first], before, after)

    def _around(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Since and until of spans of symbols that have looked at both neighbours."""
        left, right = np.maximum(first - 1, 0), np.minimum(last + 1, len(self.name) - 1)
        alone_left = (first == 0) | (self.row[left] != self.row[first])
        alone_right = (last == len(self.name) - 1) | (self.row[right] != self.row[last])
        return np.where(alone_left, self.since[first] - 1, self.since[left]), np.where(alone_right, self.until[last] + 1, self.until[right])

    def pairs(self, turn: int) -> Symbols:
        """Name each left half that is followed by a right half together with it."""
        every = np.arange(len(self.name))
        right = (mix(self.name ^ np.uint64(turn)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(every), bool)
        joins[:-1] = ~right[:-1] & right[1:] & (self.row[1:] == self.row[:-1])
        since, until = self._around(every, every)
        since, until = np.where(right, since, self.since), np.where(right, self.until, until)
        other = np.minimum(every + 1, len(every) - 1)
        name = np.where(joins, mix(self.name + mix(self.name[other]) * np.uint64(3)), self.name)
        until = np.where(joins, self.until[other], until)
        stays = np.ones(len(every), bool)
        stays[1:] = ~joins[:-1]
        return Symbols(*(x[stays] for x in (name, self.row, since, until)))


def recompress(hashes: np.ndarray, row: np.ndarray) -> Symbols:
    """The symbols of all texts after all rounds, given hashes of their words."""
    every = np.arange(len(hashes))
    found = Symbols(hashes, row, every, every + 1)
    for turn in range(ROUNDS if len(hashes) else 0):
        found = found.runs().pairs(2 * turn + 1).pairs(2 * turn + 2)
    return found


def _least(name: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Place of the least name in each name[lo:hi], the first of equal ones."""
    best = np.arange(len(name))
    out = lo.copy()
    power = np.frexp((hi - lo).astype(float))[1] - 1
    for k in range(int(power.max(initial=0)) + 1):
        some = np.flatnonzero(power == k)
        one, two = best[lo[some]], best[hi[some] - (1 << k)]
        out[some] = np.where(name[two] < name[one], two, one)
        later = best[1 << k :]
        same = best[: len(later)]
        best = np.where(name[later] < name[same], later, same)
    return out


def passages(hashes: np.ndarray, row: np.ndarray, first: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same pick: a hash of the words that determine it, a hash of all their words, the first window, their number."""
    symbols = recompress(hashes, row)
    at = np.arange(len(hashes))
    at = at[at + size <= first[1:][row]]
    lo, hi = np.searchsorted(symbols.since, at), np.searchsorted(symbols.until, at + size, "right")
    some = lo < hi
    # A window that determines no symbol, as within long runs, stands for itself.
    since, until = at.copy(), at + size
    pick = _least(symbols.name, lo[some], hi[some])
    since[some], until[some] = symbols.since[pick], symbols.until[pick]
    name = span_hashes(hashes, since, until)
    pick = np.where(some, since, -at - 1)
    new = np.ones(len(at), bool)
    new[1:] = (pick[1:] != pick[:-1]) | (name[1:] != name[:-1]) | (at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    count = np.diff(begin, append=len(at))
    start = at[begin]
    return name[begin], span_hashes(hashes, start, start + count - 1 + size), start, count


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        w = words(batch.column("text"))
        name, span, start, count = passages(w.hashes(), w.row, w.first)
        own = w.row[start]
        given = [batch.column(c).to_numpy()[own] for c in ("row_key", "doc_id")]
        columns = [*map(pa.array, given), _signed(name), _signed(span), pa.array(start - w.first[own]), pa.array(count)]
        yield pa.RecordBatch.from_arrays(columns, names=["row_key", "doc_id", "name", "span", "at", "n"])


def _ranges(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, pa.StructArray]:
    """Row and fields of each item in a column of lists."""
    lists = batch.column(column)
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten()


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        w = words(batch.column("text"))
        row, asked = _ranges(batch, "asked")
        at, n = asked.field("at").to_numpy(), asked.field("n").to_numpy()
        hashes, start = windows(w.hashes(), w.first, WINDOW)
        every = gather(np.arange(len(w.row) + 1), w.first[row] + at, n)
        owner = np.repeat(row, n)
        given = [pa.array(batch.column(c).to_numpy()[owner]) for c in ("row_key", "doc_id")]
        columns = [*given, pa.array(np.repeat(asked.field("name").to_numpy(), n)), _signed(hashes[np.searchsorted(start, every)]), pa.array(every - w.first[owner]), pa.array(np.ones(len(every), np.int64))]
        yield pa.RecordBatch.from_arrays(columns, names=["row_key", "doc_id", "name", "span", "at", "n"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        w = words(batch.column("text"))
        row, found = _ranges(batch, "repeated")
        begin = w.first[row] + found.field("at").to_numpy()
        change = np.zeros(len(w.row) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + found.field("n").to_numpy() - 1 + WINDOW, -1)
        kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        # The kept words with a blank after each, cut where the next text begins.
        lengths = w.ends[kept] - w.starts[kept] + 1
        data = gather(np.append(w.data, np.uint8(0x20)), w.starts[kept], lengths)
        ends = np.cumsum(lengths)
        data[ends - 1] = 0x20
        upto = np.concatenate([[0], ends])[np.searchsorted(w.row[kept], np.arange(batch.num_rows + 1))]
        whole = data.tobytes()
        texts = [whole[a : max(a, b - 1)].decode() for a, b in zip(upto[:-1], upto[1:], strict=True)]
        removed = w.counts - np.bincount(w.row[kept], minlength=batch.num_rows)
        plain = batch.select(["doc_id"])
        yield append_columns(plain, ["n_words", "n_removed", "text"], [w.counts, removed, pa.array(texts, pa.string())])


_FOUND = "row_key long, doc_id long, name long, span long, at long, n long"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages of 50 words or more that a document of smaller id has.

    Returns doc_id, n_words, n_removed and text, the kept words joined by one space. A word goes
    if it is in a window of 50 words that also occurs in a document with a smaller ``doc_id``;
    what counts is the text as given, not what is left of it. Repeats within one document stay.
    A null text counts as empty. Rows with a null ``doc_id`` stay whole and make no others go. Rows
    that repeat an id are judged one by one against smaller ids. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = written(rows.where("doc_id IS NOT NULL").mapInArrow(_find_passages, _FOUND), "passages")
    spans = found.groupBy("name", "span").agg(F.min("doc_id").alias("first"), F.count("*").alias("times"))
    names = spans.groupBy("name").agg(F.count("*").alias("spans"), F.sum("times").alias("all")).where("all > 1")
    shared = found.join(written(spans.join(names, "name").drop("all"), "shared-passages"), ["name", "span"])
    # A passage that a smaller document has as a whole goes. What is the first of its kind may still
    # have windows in common with others around the same symbol.
    whole = shared.where("first < doc_id").select("row_key", "at", "n")
    asked = shared.where("first = doc_id AND spans > 1").groupBy("row_key").agg(F.collect_set(F.struct("name", "at", "n")).alias("asked"))
    asked = written(asked, "doubtful-passages")
    single = written(likely_in(rows, asked, "row_key").join(asked, "row_key").mapInArrow(_find_windows, _FOUND), "windows")
    least = single.groupBy("name", "span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    parts = single.join(least, ["name", "span"]).where("first < doc_id").select("row_key", "at", "n")
    repeated = whole.union(parts).groupBy("row_key").agg(F.collect_set(F.struct("at", "n")).alias("repeated"))
    return rows.join(repeated, "row_key", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the kept text."""
    left = remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
