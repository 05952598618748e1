"""How two tokenizers cut the same texts, and which of their tokens go together.

Both read a blank and then the text: a byte-level BPE tokenizer (A) and one of pieces (B). Where a token
of each ends at the same byte, a group ends. Within a group, tokens are linked if their bytes overlap.

No token of either crosses from a character that is no white space to a blank. So any range of bytes
can be read by itself: what comes before the first such place stays open, as does what comes after the
last, and all between is closed for good. These fragments join in any order of joining, which lets
many tasks share a very long document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from hashlib import sha256
from itertools import chain
from os import environ, path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import Strings, byte_characters
from encore.llm.pieces import remembered
from encore.llm.shared import table, written
from encore.llm.text import buffers, gather, per_row, sliced

#: Bytes of a range; longer texts are shared among tasks.
RANGE_BYTES = 1 << 16
#: Fragments that a task joins to one.
_JOINED = 8
#: Bytes of texts that look up counts together, and of those that are worked on at a time.
BLOCK_BYTES = 1 << 23
_SLICE_BYTES = 1 << 20
#: Characters of distinct words that a worker remembers.
_REMEMBERED = 3_000_000
#: Words that are encoded as one text.
_LINE = 200

_TOKENS = "doc_id long, text string, a array<int>, b array<int>, right boolean"
_FRAGMENT = "row string, doc_id long, at long, head binary, cut boolean, a array<int>, b array<int>, tail binary, right boolean"

# Bytes that end a character which is no white space. Some letters end like white space does; they are left out.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = _SOLID[0x80:] = True
_SOLID[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


def cuts(data: np.ndarray) -> np.ndarray:
    """Places that no token crosses."""
    return np.flatnonzero((data[1:] == 0x20) & _SOLID[data[:-1]]) + 1


@dataclass
class Tokens:
    """Tokens of some texts, one text after another."""

    ids: np.ndarray
    offsets: np.ndarray  #: where each text's tokens begin and the last end

    def of(self, i: int) -> np.ndarray:
        return self.ids[self.offsets[i] : self.offsets[i + 1]]


class Tokenizers:
    """Both tokenizers, with what they made of each distinct word."""

    def __init__(self, first: str, second: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        byte = {c: b for b, c in enumerate(byte_characters())}
        names = (self.a.id_to_token(i) for i in range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(byte.get(c, 0) for c in name or "") for name in names]
        self.blank = self.b.piece_to_id("▁")
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.right = np.zeros(0, bool)
        self.found = [Tokens(np.zeros(0, np.int32), np.zeros(1, np.int64)) for _ in range(2)]

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before, many at a time where none can meet the next one's first token."""
        raw = [w.encode() for w in words]
        solid = _SOLID[np.fromiter((w[-1] for w in raw), np.uint8, len(raw))]
        for some, size in ((np.flatnonzero(solid).tolist(), _LINE), (np.flatnonzero(~solid).tolist(), 1)):
            if some:
                self._add([words[i] for i in some], [raw[i] for i in some], size)

    def _add(self, words: list[str], raw: list[bytes], size: int) -> None:
        """Encode so many words as one. ``right`` tells whether both tokenizers keep a word's bytes."""
        lines = ["".join(words[i : i + size]) for i in range(0, len(words), size)]
        a = [x.ids for x in self.a.encode_batch_fast(lines, add_special_tokens=False)]
        # The other tokenizer puts the first blank there itself, but not before an empty text.
        b = [ids or [self.blank] for ids in self.b.encode([line[1:] for line in lines], num_threads=1)]
        flat = [np.fromiter(chain.from_iterable(x), np.int32) for x in (a, b)]
        if size == 1:
            spelt = ([b"".join(map(table.__getitem__, ids)) for ids in x] for table, x in ((self.a_bytes, a), (self.b_bytes, b)))
            right = np.array([x == y == w for x, y, w in zip(*spelt, raw, strict=True)], bool)
            sizes = [np.fromiter(map(len, x), np.int64) for x in (a, b)]
        else:
            whole = b"".join(raw)
            if any(b"".join(map(table.__getitem__, ids.tolist())) != whole for table, ids in zip((self.a_bytes, self.b_bytes), flat, strict=True)):
                self._add(words, raw, 1)
                return
            ends, right = np.cumsum(np.fromiter(map(len, raw), np.int64)), np.ones(len(words), bool)
            sizes = [np.diff(np.searchsorted(np.cumsum(n[ids]), ends) + 1, prepend=0) for n, ids in zip((self.a_lengths, self.b_lengths), flat, strict=True)]
        for i in range(2):
            old = self.found[i]
            self.found[i] = Tokens(np.concatenate([old.ids, flat[i]]), np.concatenate([old.offsets, old.offsets[-1] + np.cumsum(sizes[i])]))
        self.right = np.concatenate([self.right, right])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.held += sum(map(len, words))

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of texts that begin with a blank or are empty, and which of them both tokenizers keep as they are."""
        if self.held > _REMEMBERED:
            self._forget()
        data, offsets = buffers(texts)
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = first[cuts(data)] = True
        starts = np.flatnonzero(first)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        numbers = np.array([self.known[w] for w in distinct], np.int64)[words.indices.to_numpy()]
        row = np.searchsorted(offsets, starts[:-1], "right") - 1
        out = []
        for found in self.found:
            sizes = np.diff(found.offsets)[numbers]
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, sizes, len(texts)).astype(np.int64))])
            out.append(Tokens(gather(found.ids, found.offsets[numbers], sizes), ends))
        return out[0], out[1], np.bincount(row, ~self.right[numbers], len(texts)) == 0


def _no_ids() -> np.ndarray:
    return np.zeros(0, np.int32)


@dataclass
class Fragment:
    """What a range of bytes tells by itself."""

    head: bytes  #: bytes before the first cut, or all of them
    cut: bool = False
    a: np.ndarray = field(default_factory=_no_ids)  #: tokens between the first and the last cut
    b: np.ndarray = field(default_factory=_no_ids)
    tail: bytes = b""  #: bytes after the last cut
    right: bool = True

    @classmethod
    def read(cls, data: bytes, tokenizers: Tokenizers) -> Fragment:
        at = cuts(np.frombuffer(data, np.uint8))
        if not len(at):
            return cls(data)
        return cls(data[: at[0]], True, tail=data[at[-1] :]).closing(data[at[0] : at[-1]], tokenizers)

    def closing(self, data: bytes, tokenizers: Tokenizers) -> Fragment:
        """With the tokens of ``data`` at the end of its own."""
        a, b, right = tokenizers.encode(pa.array([data.decode()]))
        return replace(self, a=np.concatenate([self.a, a.ids]), b=np.concatenate([self.b, b.ids]), right=self.right and bool(right[0]))

    def joined(self, other: Fragment, tokenizers: Tokenizers) -> Fragment:
        """The fragment of both ranges together."""
        if not self.cut:
            return replace(other, head=self.head + other.head)
        if not other.cut:
            return replace(self, tail=self.tail + other.head)
        closed = self.closing(self.tail + other.head, tokenizers)
        return Fragment(self.head, True, np.concatenate([closed.a, other.a]), np.concatenate([closed.b, other.b]), other.tail, closed.right and other.right)

    def whole(self, tokenizers: Tokenizers) -> Fragment:
        """The tokens of a document of which this is all."""
        first = Fragment(b"").closing(self.head, tokenizers)
        last = Fragment(b"").closing(self.tail, tokenizers)
        parts = (first, self, last)
        return Fragment(b"", True, *(np.concatenate([getattr(p, x) for p in parts]) for x in ("a", "b")), right=all(p.right for p in parts))


def _lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _aligned(ids: pa.Array, a: Tokens, b: Tokens, right: np.ndarray, tokenizers: Tokenizers) -> pa.RecordBatch:
    """Groups and links of some documents; those not kept as they are have no tokens."""
    a, b = (Tokens(x.ids[np.repeat(right, np.diff(x.offsets))], np.concatenate([[0], np.cumsum(np.diff(x.offsets) * right)])) for x in (a, b))
    # All documents together make one sequence of bytes; at the end of each, tokens of both kinds end.
    a_ends, b_ends = np.cumsum(tokenizers.a_lengths[a.ids]), np.cumsum(tokenizers.b_lengths[b.ids])
    any_end = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 0, bool)
    any_end[a_ends] = any_end[b_ends] = True
    ends = np.flatnonzero(any_end)
    a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    links = a.ids[a_at].astype(np.int64) << 32 | b.ids[b_at]
    both = np.flatnonzero((a_ends[a_at] == ends) & (b_ends[b_at] == ends)) if len(ends) else np.zeros(0, int)
    bounds = np.concatenate([[0], a_ends])[a.offsets]  # of the documents, in bytes
    of_links, of_groups = np.searchsorted(ends, bounds, "right"), np.searchsorted(ends[both], bounds, "right")
    counts = (np.diff(at[both] + 1, prepend=0) for at in (a_at, b_at))
    columns = [ids, _lists(a.ids, a.offsets, pa.int32()), _lists(b.ids, b.offsets, pa.int32())]
    columns += [*(_lists(c, of_groups, pa.int32()) for c in counts), _lists(links, of_links, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "a_ids", "b_ids", "a_counts", "b_counts", "links"])


class Alignment:
    """Both tokenizers for use in tasks; their files are read on the driver only."""

    def __init__(self, spark: SparkSession, first: str, second: str) -> None:
        with open(first, encoding="utf-8") as a, open(second, "rb") as b:
            self.files = spark.sparkContext.broadcast((a.read(), b.read()))
        self.name = f"aligned {first} {second}"

    @property
    def tokenizers(self) -> Tokenizers:
        return remembered(self.name, lambda: Tokenizers(*self.files.value))

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups and links of documents that have a text, or tokens found before."""
        tokenizers = self.tokenizers
        for batch in sliced(batches, "text", _SLICE_BYTES):
            text = batch.column("text").fill_null("")
            text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
            some = batch.column("right").is_valid().to_numpy(zero_copy_only=False)
            if not some.any():
                yield _aligned(batch.column("doc_id"), *tokenizers.encode(text), tokenizers)
                continue
            for start, end in zip(*(np.concatenate(x) for x in (([0], np.flatnonzero(np.diff(some)) + 1), (np.flatnonzero(np.diff(some)) + 1, [len(some)]))), strict=True):
                ids = batch.column("doc_id").slice(start, end - start)
                if some[start]:
                    lists = (batch.column(c).slice(start, end - start) for c in ("a", "b"))
                    found = (Tokens(x.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(x).to_numpy())])) for x in lists)
                    yield _aligned(ids, *found, batch.column("right").slice(start, end - start).to_numpy(zero_copy_only=False), tokenizers)
                else:
                    yield _aligned(ids, *tokenizers.encode(text.slice(start, end - start)), tokenizers)

    def long_documents(self, docs: DataFrame) -> DataFrame:
        """Tokens of very long texts, each read in ranges by many tasks."""

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                    data, row = b" " + text.encode(), uuid.uuid4().hex
                    parts = [data[i : i + RANGE_BYTES] for i in range(0, len(data), RANGE_BYTES)]
                    yield pa.RecordBatch.from_pydict({"row": [row] * len(parts), "doc_id": pa.array([doc_id] * len(parts), pa.int64()), "at": range(len(parts)), "data": parts})

        def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield _as_row(Fragment.read(row["data"], self.tokenizers), row)

        def join(group: pa.Table) -> pa.Table:
            group = group.sort_by("at")
            rows = group.select(["row", "doc_id", "at"]).to_pylist()
            found = reduce(lambda x, y: x.joined(y, self.tokenizers), (part for batch in group.to_batches() for part in _as_fragments(batch)))
            return pa.Table.from_batches([_as_row(found, {**rows[0], "at": rows[0]["at"] // _JOINED})])

        def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, part in enumerate(_as_fragments(batch)):
                    found = part.whole(self.tokenizers)
                    columns = [batch.column("doc_id").slice(i, 1), pa.array([None], pa.string()), *(_lists(x, np.array([0, len(x)]), pa.int32()) for x in (found.a, found.b)), pa.array([found.right])]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "a", "b", "right"])

        parts = written(docs.mapInArrow(ranges, "row string, doc_id long, at long, data binary"), "text-ranges")
        most = parts.agg(F.max("at")).first()[0] or 0
        found = parts.repartition("row", "at").mapInArrow(fragments, _FRAGMENT)
        while most:
            found = found.groupBy("row", F.floor(F.col("at") / _JOINED)).applyInArrow(join, _FRAGMENT)
            most //= _JOINED
        return written(found.mapInArrow(close, _TOKENS), "long-documents")

    def prepared(self, docs: DataFrame) -> DataFrame:
        """What :meth:`read` takes: texts, and tokens instead of very long ones."""
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        long = F.coalesce(F.octet_length("text") >= RANGE_BYTES, F.lit(False))
        none = (F.lit(None).cast(kind).alias(name) for name, kind in (("a", "array<int>"), ("b", "array<int>"), ("right", "boolean")))
        return rows.where(~long).select("*", *none).union(self.long_documents(rows.where(long)))


def _as_row(found: Fragment, row: dict[str, object]) -> pa.RecordBatch:
    columns = {"row": [row["row"]], "doc_id": pa.array([row["doc_id"]], pa.int64()), "at": [row["at"]]}
    lists = {x: _lists(getattr(found, x), np.array([0, len(getattr(found, x))]), pa.int32()) for x in ("a", "b")}
    return pa.RecordBatch.from_pydict({**columns, "head": [found.head], "cut": [found.cut], **lists, "tail": [found.tail], "right": [found.right]})


def _as_fragments(batch: pa.RecordBatch) -> Iterator[Fragment]:
    for i, r in enumerate(batch.select(["head", "cut", "tail", "right"]).to_pylist()):
        a, b = (batch.column(x)[i].values.to_numpy() for x in ("a", "b"))
        yield Fragment(r["head"], r["cut"], a, b, r["tail"], r["right"])


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The tokens of each text by two tokenizers, and how they go together.

    ``first`` is the path of a byte-level BPE tokenizer file in JSON, ``second`` that of a
    sentencepiece model. Returns doc_id, ``a_ids`` and ``b_ids``, how many of them each group has
    (``a_counts``, ``b_counts``), and a number for each link, the A id times 2 to the 32nd plus the
    B id. A text has no tokens if it is null or empty or if either tokenizer's tokens don't spell
    it. Rows that repeat an id, or have none, each have their own result. Other columns are ignored.
    """
    found = Alignment(docs.sparkSession, first, second)
    schema = "doc_id long, a_ids array<int>, b_ids array<int>, a_counts array<int>, b_counts array<int>, links array<long>"
    return found.prepared(docs).mapInArrow(found.read, schema)


def _group_texts(batch: pa.RecordBatch, numbers: Strings) -> Iterator[bytes]:
    """Groups of each document as text: ids of A, a bar, ids of B; groups are parted by semicolons."""
    a, b, a_counts, b_counts = (batch.column(c) for c in ("a_ids", "b_ids", "a_counts", "b_counts"))
    a_last, b_last = (np.cumsum(c.flatten().to_numpy()) for c in (a_counts, b_counts))
    a_of, b_of = (np.repeat(np.arange(len(last)), np.diff(last, prepend=0)) for last in (a_last, b_last))
    ids, marks = np.zeros(len(a_of) + len(b_of), np.int64), np.full(len(a_of) + len(b_of), ord(","), np.uint8)
    ids[np.arange(len(a_of)) + np.concatenate([[0], b_last])[a_of]] = a.flatten().to_numpy()
    ids[np.arange(len(b_of)) + a_last[b_of]] = b.flatten().to_numpy()
    marks[a_last + np.concatenate([[0], b_last])[:-1] - 1] = ord("|")
    marks[a_last + b_last - 1] = ord(";")
    lengths = numbers.lengths[ids]
    data, ends = gather(numbers.data, numbers.starts[ids], lengths), np.concatenate([[0], np.cumsum(lengths)])
    data[ends[1:] - 1] = marks
    tokens = np.concatenate([[0], np.cumsum(pc.add(pc.list_value_length(a), pc.list_value_length(b)).to_numpy())])
    for start, end in zip(ends[tokens[:-1]].tolist(), ends[tokens[1:]].tolist(), strict=True):
        yield data[start : max(start, end - 1)].tobytes()


def link_counts(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Size of each document's alignment, and how common its links are in all documents.

    Tokenizers and rows are those of :func:`align_tokens`. A link counts as often as its pair of ids
    is linked in all documents. ``n_best`` is the number of a document's links that no other link of
    the same B id surpasses, ``count_sum`` the sum of its links' counts. ``groups_sha256`` is the
    digest of its groups as text, empty without tokens.

    Documents are dealt into blocks. A block looks up each of its distinct links once, so its texts
    are tokenized twice but its many links are never moved.
    """
    found = Alignment(docs.sparkSession, first, second)
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    rows = found.prepared(docs)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def distinct(block: pa.Table) -> pa.Table:
        parts = [np.unique(b.column("links").flatten().to_numpy(), return_counts=True) for b in found.read(iter(block.to_batches()))]
        links, times = (np.concatenate(x) for x in zip(*parts, strict=True))
        links, number = np.unique(links, return_inverse=True)
        times = np.bincount(number, times, len(links)).astype(np.int64)
        return pa.table({"block": pa.array(np.full(len(links), block.column("block")[0].as_py())), "link": links, "times": times})

    def look_up(block: pa.Table, known: pa.Table) -> pa.Table:
        known, numbers = known.sort_by("link"), Strings([str(i) for i in range(1 << 16)])
        links, count, best = (known.column(c).to_numpy() for c in ("link", "count", "best"))
        parts = []
        for batch in found.read(iter(block.to_batches())):
            at = np.searchsorted(links, batch.column("links").flatten().to_numpy())
            sizes = {n: pc.list_value_length(batch.column(c)).cast("int64") for n, c in (("n_a", "a_ids"), ("n_b", "b_ids"), ("n_groups", "a_counts"), ("n_links", "links"))}
            offsets = np.concatenate([[0], np.cumsum(sizes["n_links"].to_numpy())])
            digests = [sha256(x).hexdigest() if x else "" for x in _group_texts(batch, numbers)]
            sums = {"n_best": per_row(best[at], offsets), "count_sum": per_row(count[at], offsets)}
            parts.append(pa.table({"doc_id": batch.column("doc_id"), **sizes, **sums, "groups_sha256": digests}))
        return pa.concat_tables(parts)

    links = written(rows.groupBy("block").applyInArrow(distinct, "block long, link long, times long"), "block-links")
    pairs = links.groupBy("link").agg(F.sum("times").alias("count")).withColumn("b", F.col("link") % (1 << 32))
    best = pairs.groupBy("b").agg(F.max("count").alias("most"))
    pairs = pairs.join(best, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))
    known = links.select("block", "link").join(pairs, "link")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(look_up, result)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers in TOKENIZER_DIR go together, for every document."""
    first, second = (path.join(environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return link_counts(table(spark, folder, "documents"), first, second)
