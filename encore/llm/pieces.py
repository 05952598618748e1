"""Cutting texts into the pieces that a BPE tokenizer encodes one by one.

Tokenizers first find special tokens, then cut the rest by a pattern of letters, numbers,
white space and other characters. Here the cuts of many texts are found at once from the
classes of all their code points. As most pieces occur again and again, each distinct piece
is encoded once per worker and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any
from unicodedata import category

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from encore.llm.text import Memory, gather, mix, word_hashes

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Unicode's White_Space characters.
_WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings after an apostrophe that are pieces of their own.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    out[_WHITE] = SPACE
    newer = _newer()
    for some in (newer[i : i + 4096] for i in range(0, len(newer), 4096)):
        for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
            for c, _ in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(some):
                out[ord(c)] = kind
    return out


def _newer() -> str:
    """Characters that Python's Unicode tables lack; the tokenizers library may know them."""
    return "".join(c for c in map(chr, range(0x40000)) if category(c) == "Cn")


@cache
def _newer_capitals() -> re.Pattern[str]:
    lower = normalizers.Lowercase()
    return re.compile("[" + "".join(c for c in _newer() if lower.normalize_str(c) != c) + "]|(?!)")


def lower_case(text: str) -> str:
    """Each character in lower case by itself (a capital sigma has one small form)."""
    known = _newer_capitals().sub(lambda c: normalizers.Lowercase().normalize_str(c[0]), text)
    return known.replace("Σ", "σ").lower()


@dataclass
class Pieces:
    """Pieces of some texts, in order, as spans of code points."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray  #: text that each piece is in
    special: np.ndarray  #: id of the special token that a piece is, or -1

    def texts(self, some: np.ndarray) -> list[str]:
        """The pieces with the given numbers."""
        lengths = self.ends[some] - self.starts[some]
        joined = gather(self.points, self.starts[some], lengths).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        ends = np.cumsum(lengths)
        return [joined[start:end] for start, end in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]


def cut(texts: Sequence[str | None], special: dict[str, int], normal: Callable[[str], str] | None, spaces: bool) -> Pieces:
    """Cut all texts into pieces; null counts as empty.

    ``special`` tokens are found first, in the text as it is; what lies between is put through
    ``normal``. With ``spaces``, white space is kept: a blank goes with what follows it, and runs
    of digits stay whole. Without, white space is dropped and each digit is a piece.
    """
    parts: list[str] = []
    rows: list[int] = []
    ids: list[int] = []
    found = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
    for row, text in enumerate(texts):
        for part in found.split(text) if found and text and any(s in text for s in special) else [text]:
            if part:
                token = special.get(part, -1)
                parts.append(normal(part) if normal and token < 0 else part)
                rows.append(row)
                ids.append(token)
    points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    part_ids = np.array(ids, np.int64)
    inside = np.repeat(part_ids >= 0, np.diff(offsets))  # of special tokens, which stay whole

    kind = np.where(inside, OTHER, _classes()[points]).astype(np.uint8)
    first = np.zeros(len(points) + 1, bool)
    first[offsets] = True
    new = first[:-1].copy()
    new[1:] |= kind[1:] != kind[:-1]
    if not spaces:
        new |= kind == NUMBER
    new &= ~inside | first[:-1]
    _endings(points, kind, first, new, inside, spaces)
    if spaces:
        # The last character of white space before something else is a piece of its own; a blank joins what follows.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1]) if len(kind) else np.zeros(0, int)
        new[last] = True
        new[last[points[last] == 0x20] + 1] = False
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(points))[: len(starts)]
    if not spaces:
        some = kind[starts] != SPACE
        starts, ends = starts[some], ends[some]
    part = np.searchsorted(offsets, starts, "right") - 1
    return Pieces(points, starts, ends, np.array(rows, np.int64)[part], part_ids[part])


def _endings(points: np.ndarray, kind: np.ndarray, first: np.ndarray, new: np.ndarray, inside: np.ndarray, spaces: bool) -> None:
    """Make an apostrophe and the ending after it one piece, if nothing precedes it in its run."""
    quote = np.flatnonzero((points == 0x27) & new & ~inside)
    if spaces:
        quote = quote[(quote == 0) | first[quote] | (points[quote - 1] != 0x20)]
    n = len(points)
    for ending in sorted(_ENDINGS, key=len):
        at = quote[quote + len(ending) < n]
        for k, c in enumerate(ending, 1):
            at = at[(points[at + k] == ord(c)) & ~first[at + k] & ~inside[at + k]]
        new[at + 1] = False
        after = at + len(ending) + 1
        after = after[after < n]
        new[after] = True


_encoders: dict[str, Any] = {}


def remembered[T](name: str, make: Callable[[], T]) -> T:
    """The encoder, or tokenizers, of that name in this worker, which keeps what it learned for the next task."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = make()
    return _encoders[name]


class Encoder:
    """Token ids of pieces, by a function that encodes distinct ones: texts -> (all ids, how many each)."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self.spans = Memory()  # where the ids of a piece begin, and how many there are
        self.ids = np.zeros(0, np.int64)

    def __call__(self, pieces: Pieces, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids begin and the last end."""
        hashes = word_hashes(mix(pieces.points.astype(np.uint64) + np.uint64(1)), pieces.starts, pieces.ends)
        hashes[pieces.special >= 0] = mix(pieces.special[pieces.special >= 0].astype(np.uint64))
        keys, example, number = np.unique(hashes, return_index=True, return_inverse=True)
        new = self.spans.unknown(keys)
        if new.any():
            self._learn(pieces, keys[new], example[new])
        starts, lengths = self.spans[keys][number].T if len(keys) else np.zeros((2, 0), np.int64)
        offsets = np.zeros(rows + 1, np.int64)
        np.cumsum(np.bincount(pieces.row, lengths, rows), out=offsets[1:])
        return gather(self.ids, starts, lengths), offsets

    def _learn(self, pieces: Pieces, keys: np.ndarray, example: np.ndarray) -> None:
        special = pieces.special[example]
        plain = np.flatnonzero(special < 0)
        ids, counts = self.encode(pieces.texts(example[plain]))
        lengths = np.ones(len(keys), np.int64)
        lengths[plain] = counts
        flat = np.repeat(special, lengths)
        flat[flat < 0] = ids
        self.ids = np.concatenate([self.ids[: len(self.ids) if len(self.spans.keys) else 0], flat])
        self.spans.learn(keys, np.stack([len(self.ids) - np.cumsum(lengths[::-1])[::-1], lengths], 1))
