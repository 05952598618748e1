"""Words, shingles and hashes of many texts at once, as flat numpy arrays.

A word is a longest run of characters other than space and U+0009 to U+000D. Texts
stay in the UTF-8 buffers that Arrow hands to a Python worker: words are found and
hashed for a whole slice of rows together, never one text at a time. Slices are cut so
that their texts stay within a number of bytes, whatever the number of rows in an Arrow
batch; only a single text longer than that makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1, modulo 2 ** 64; kept for the next call."""
    if name not in _powers or len(_powers[name]) < n:
        out = np.full(1 << max(17, n.bit_length()), base, np.uint64)
        out[0] = 1
        _powers[name] = np.multiply.accumulate(out)
    return _powers[name][:n]


def word_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span values[start:end], for spans in order that don't overlap and aren't empty.

    Every place in a span has a random factor of its own. The powers of :func:`span_hashes` are
    related, so that some long spans of only two values would share a hash.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    longest = int((ends - starts).max())
    if len(_powers.get("places", ())) < longest:
        _powers["places"] = mix(np.arange(1, max(longest, 1 << 16) + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    place = np.arange(len(values), dtype=np.int32)
    place -= np.repeat(np.append(0, starts).astype(np.int32), np.diff(starts, prepend=0, append=len(values)))
    sums = _powers["places"][np.minimum(place, longest - 1, out=place)]
    sums *= values
    np.cumsum(sums, out=sums)
    found = sums[ends - 1] - np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix(found + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span values[start:end]; equal spans have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, "up", len(values)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _power(_INVERSE, "down", len(values) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and the last ends; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def sliced(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with at most ``most`` bytes of text or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    """All words of some texts, in order."""

    data: np.ndarray  #: bytes of the texts
    offsets: np.ndarray  #: where each text begins in data
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    row: np.ndarray  #: text that each word is in
    first: np.ndarray  #: number of the first word of each text, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return word_hashes(mix(np.arange(1, 257, dtype=np.uint64))[self.data], self.starts, self.ends)


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Find all words; ``lower`` turns A-Z into a-z first."""
    data, offsets = buffers(texts)
    data = _LOWER[data] if lower else data
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begins = np.zeros(len(data) + 1, bool)  # where a text begins, and after the last one
    begins[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (begins[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (begins[1:] | ~inside[2:])) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the number of each run's first word."""
    counts = np.diff(first)
    at = np.arange(len(hashes))
    starts = at[at + size <= np.repeat(first[1:], counts)]
    return span_hashes(hashes, starts, starts + size), starts


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of flags[offsets[i]:offsets[i + 1]] for each i."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] of every span, one after another."""
    ends = np.cumsum(lengths)
    at = np.arange(int(ends[-1]) if len(ends) else 0)
    return values[at + np.repeat(starts - (ends - lengths), lengths)]


def append_columns(batch: pa.RecordBatch, names: list[str], arrays: list) -> pa.RecordBatch:
    """The batch with further columns at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x) if isinstance(x, np.ndarray) else x for x in arrays)], names=[*batch.schema.names, *names])


class Memory:
    """What a worker has found out about distinct words, by their 64-bit hashes."""

    def __init__(self, most: int = 1_000_000) -> None:
        self.most = most
        self.keys = np.zeros(0, np.uint64)
        self.values: np.ndarray | None = None

    def unknown(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys have no value. Once full, the memory begins anew."""
        if len(self.keys) > self.most:
            self.__init__(self.most)
        if not len(self.keys):
            return np.ones(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def learn(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add a row of values for each new key."""
        if self.values is None:
            self.values = values[:0]
        joined = np.concatenate([self.keys, keys])
        order = np.argsort(joined, kind="stable")
        self.keys, self.values = joined[order], np.concatenate([self.values, values])[order]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.keys, keys)]
