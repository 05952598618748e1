"""Token ids in binary files with Elias-Fano coded document boundaries.

A file holds the ids of many documents, one after another, and after them an index: the
numbers of the documents and where each one's ids begin, both as Elias-Fano sequences. These
take about two bits an entry more than the logarithm of the mean gap, and give any single
entry by a look into a few samples, without a table of 64-bit offsets.

Layout, all numbers little-endian: ids (2 or 4 bytes each); for boundaries and then for
document numbers the low bits, the high bits and the samples; at the very end a JSON trailer
that says where these lie, its length as 4 bytes, and the mark ``EFT1``.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.pieces import Encoder, cut, remembered
from encore.llm.shared import kept, run_folder, table
from encore.llm.text import sliced

MARK = b"EFT1"
SAMPLE = 256  #: one sampled position for so many entries
_BITS = np.array([bin(b).count("1") for b in range(256)], np.int64)


@dataclass
class EliasFano:
    """A non-decreasing sequence of whole numbers from 0 in close to the least space."""

    n: int
    width: int  #: low bits of an entry
    low: np.ndarray  #: low bits of all entries, packed
    high: np.ndarray  #: for each entry its high part as a 1 after as many 0 as it grew, packed
    samples: np.ndarray  #: byte of ``high`` that holds every SAMPLE-th 1, and the number of 1 before that byte

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n, most = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (most // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(width) & 1).astype(np.uint8)
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        packed = np.packbits(high, bitorder="little")
        before = np.cumsum(_BITS[packed]) - _BITS[packed]
        held = ones[::SAMPLE] >> 3
        return cls(n, width, np.packbits(low, bitorder="little"), packed, np.stack([held, before[held]], 1).astype(np.int64))

    def __getitem__(self, i: int) -> int:
        """Entry i, from its sample and the few bytes after it."""
        byte, before = map(int, self.samples[i // SAMPLE])
        while before + (ones := int(_BITS[self.high[byte]])) <= i:
            byte, before = byte + 1, before + ones
        bit = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[i - before]
        at = i * self.width
        some = np.unpackbits(self.low[at >> 3 : (at + self.width + 7) >> 3], bitorder="little")[at & 7 :][: self.width]
        return (byte * 8 + int(bit) - i << self.width) + int(some @ (1 << np.arange(self.width, dtype=np.int64)))

    def all(self) -> np.ndarray:
        """All entries."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        low = np.unpackbits(self.low, bitorder="little")[: self.n * self.width].reshape(self.n, self.width)
        return (ones - np.arange(self.n) << self.width) + low @ (1 << np.arange(self.width, dtype=np.int64))

    def write(self, to: BinaryIO) -> dict[str, int]:
        for part in (self.low, self.high, self.samples):
            to.write(part.tobytes())
        return {"n": self.n, "width": self.width, "low": len(self.low), "high": len(self.high), "samples": len(self.samples)}

    @classmethod
    def read(cls, data: memoryview, n: int, width: int, low: int, high: int, samples: int) -> EliasFano:
        at = np.frombuffer(data, np.uint8, low), np.frombuffer(data, np.uint8, high, low)
        return cls(n, width, *at, np.frombuffer(data[low + high :], np.int64, 2 * samples).reshape(-1, 2))


class TokenFile:
    """A token file opened for reading."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        size = source.size()
        source.seek(size - 8)
        tail = source.read(8)
        if tail[4:] != MARK:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:4], "little")
        source.seek(size - 8 - length)
        said = json.loads(source.read(length))
        self.kind, self.base = np.dtype(said["ids"]), said["base"]
        source.seek(said["index"])
        data = memoryview(source.read(size - 8 - length - said["index"]))
        self.bounds = EliasFano.read(data, **said["bounds"])
        used = self.bounds.low.nbytes + self.bounds.high.nbytes + self.bounds.samples.nbytes
        self.numbers = EliasFano.read(data[used:], **said["numbers"])

    def __len__(self) -> int:
        return self.numbers.n

    def document(self, i: int) -> tuple[int, np.ndarray]:
        """Number and ids of the i-th document."""
        start, end = self.bounds[i], self.bounds[i + 1]
        self.source.seek(start * self.kind.itemsize)
        return self.numbers[i] + self.base, np.frombuffer(self.source.read((end - start) * self.kind.itemsize), self.kind)

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Number, start and ids of all documents, read in order."""
        bounds = self.bounds.all()
        self.source.seek(0)
        for number, start, end in zip(self.numbers.all() + self.base, bounds, bounds[1:], strict=False):
            yield int(number), int(start), np.frombuffer(self.source.read(int(end - start) * self.kind.itemsize), self.kind)


def _opened(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder and its path there; ``file:/x`` and plain paths are local."""
    if folder.startswith("file:/") and not folder.startswith("file:///"):
        folder = "file:///" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer: str, end: int, folder: str) -> DataFrame:
    """Encode ``docs`` and write the ids in ascending ``doc_id`` order; returns a row for each file.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, read on the driver only. The id
    ``end`` follows each document; a null or empty text has that id alone. Rows with a null
    ``doc_id`` are left out; rows that repeat one are each written, in the order of their texts.
    Other columns are ignored. Files appear in ``folder``, which all executors must reach. Each
    attempt of a task writes a file of its own, and only those of tasks that ended well are
    listed: file, part (their order), documents and ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        text = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(text)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(shared.value)
        library.no_truncation()
        library.no_padding()

        def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [x.ids for x in library.encode_batch_fast(texts, add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.int64), np.fromiter(map(len, found), np.int64)

        special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        kind = np.dtype("<u2" if max(library.get_vocab_size(), end) <= 1 << 16 else "<u4")
        encoder, part = remembered(f"library {tokenizer}", lambda: Encoder(encode)), 0
        numbers: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        system, path = _opened(folder)
        system.create_dir(path)
        name = f"tokens-{uuid.uuid4().hex}.eft"
        with system.open_output_stream(os.path.join(path, name)) as out:
            for batch in sliced(batches, "text"):
                pieces = cut(batch.column("text").to_pylist(), special, None, spaces=True)
                ids, offsets = encoder(pieces, batch.num_rows)
                out.write(np.insert(ids, offsets[1:], end).astype(kind).tobytes())
                numbers.append(batch.column("doc_id").to_numpy())
                counts.append(np.diff(offsets) + 1)
                part = batch.column("part")[0].as_py()
            if not numbers:
                return
            bounds = np.concatenate([[0], *counts]).cumsum()
            ordered = np.concatenate(numbers)
            said = {"ids": kind.str, "base": int(ordered[0]), "index": int(bounds[-1]) * kind.itemsize}
            said |= {"bounds": EliasFano.of(bounds).write(out), "numbers": EliasFano.of(ordered - ordered[0]).write(out)}
            trailer = json.dumps(said).encode()
            out.write(trailer + len(trailer).to_bytes(4, "little") + MARK)
        yield pa.RecordBatch.from_pydict({"file": [name], "part": [part], "documents": [len(ordered)], "ids": [int(bounds[-1])]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    return kept(ordered.mapInArrow(write, "file string, part long, documents long, ids long"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row for each document in the listed files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, in all files. The driver sees only the
    list of files, of which each holds a task's share of the documents.
    """
    listed = files.orderBy("part").toPandas()
    listed["before"] = listed.ids.cumsum() - listed.ids
    parts = files.sparkSession.createDataFrame(listed[["file", "before"]], "file string, before long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows: list[tuple[int, int, int, int]] = []
                with system.open_input_file(os.path.join(path, name)) as source:
                    for number, start, ids in TokenFile(source).documents():
                        rows.append((number, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.repartition(max(1, len(listed))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files under the shared checkpoint folder and read them back."""
    to = run_folder(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(table(spark, folder, "documents"), path, 2, to), to)
