"""BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. In each round, every word finds its pair of
neighbours with the lowest rank, by binary search over the sorted pairs of the vocabulary, and
all words merge their pairs together, until no word has a pair left.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.pieces import Encoder, cut, lower_case, remembered
from encore.llm.shared import added, table
from encore.llm.text import append_columns, gather, sliced

_NONE = np.iinfo(np.int64).max
_RESULT = ("n_tokens", "token_ids", "decoded")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class MergeTable:
    """A vocabulary's first symbols and its merges, as sorted arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str) -> None:
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.inner = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        self.last = np.array([vocabulary[c + word_end] for c in byte_characters()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NONE)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many each has."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(w) for w in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(raw)), lengths)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.last[data[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks = np.full(len(symbols), _NONE)
            ranks[:-1] = np.where(word[1:] == word[:-1], self.rank(symbols[:-1], symbols[1:]), _NONE)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(begins, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(ranks, begins), sizes)
            merging = (ranks == lowest) & (lowest < _NONE)
            # In a run such as a a a, where pairs overlap, every second one merges, from the left.
            run = np.flatnonzero(merging & ~np.roll(merging, 1)) if merging.any() else np.zeros(0, int)
            if merging[0] and not len(run):
                run = np.zeros(1, int)
            if len(run):
                at = np.flatnonzero(merging)
                merging[at[(at - run[np.searchsorted(run, at, "right") - 1]) % 2 == 1]] = False
            symbols = np.where(merging, self.made[np.where(merging, ranks, 0)], symbols)
            stay, over = ~np.roll(merging, 1), lowest == _NONE
            done.append((word[over], symbols[over]))
            symbols, word = symbols[stay & ~over], word[stay & ~over]
        if not done:
            return np.zeros(0, np.int64), lengths
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(raw))


class Tokenizer:
    """What a byte-level BPE tokenizer file with word ends says: lower case, white space dropped."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model = found["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.merges = MergeTable(model["vocab"], merges, model["end_of_word_suffix"] or "")
        tokens = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.tokens = [tokens.get(i, "") for i in range(max(tokens) + 1)]

    @staticmethod
    def normal(text: str) -> str:
        """Composed and in lower case."""
        return text.lower() if text.isascii() else lower_case(normalize("NFC", text))


class Strings:
    """Texts for numbers, joined by blanks for whole arrays of numbers at once."""

    def __init__(self, texts: list[str]) -> None:
        raw = [t.encode() + b" " for t in texts]
        self.lengths = np.array([len(x) for x in raw], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(raw), np.uint8)

    def joined(self, numbers: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """For each numbers[offsets[i]:offsets[i + 1]], the texts of its numbers with a blank between."""
        lengths = self.lengths[numbers]
        data = gather(self.data, self.starts[numbers], lengths).tobytes()
        ends = np.zeros(len(numbers) + 1, np.int64)
        np.cumsum(lengths, out=ends[1:])
        for start, end in zip(ends[offsets[:-1]], ends[offsets[1:]], strict=True):
            yield data[start : max(start, end - 1)]


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each row of ``docs`` with ``n_tokens``, ``token_ids`` and ``decoded``.

    ``tokenizer`` is the path of a tokenizer file in JSON, read on the driver only. Special
    tokens written out in a text become those tokens. The decoded text has the tokens as they
    stand in the vocabulary, a blank between them. A null or empty text has no tokens and
    decodes to an empty text; equal texts get equal ids. Columns that bear a name of the result
    are replaced, others stay.
    """
    docs = docs.drop(*_RESULT)
    shared, name = docs.sparkSession.sparkContext.broadcast(Tokenizer(tokenizer)), f"merges {tokenizer}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        encoder, strings = remembered(name, lambda: Encoder(found.merges.encode)), Strings(found.tokens)
        for batch in sliced(batches, "text"):
            pieces = cut(batch.column("text").to_pylist(), found.special, found.normal, spaces=False)
            ids, offsets = encoder(pieces, batch.num_rows)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            decoded = pa.array([x.decode() for x in strings.joined(ids, offsets)], pa.string())
            yield append_columns(batch, list(_RESULT), [np.diff(offsets), lists, decoded])

    return docs.mapInArrow(encode, added(docs, "n_tokens long, token_ids array<int>, decoded string"))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count of every text, with SHA-256 digests of its ids and of its decoded text."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_texts(docs, tokenizer).select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, by the tokenizer in TOKENIZER_DIR."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
