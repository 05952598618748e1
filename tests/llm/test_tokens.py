"""Token ids against the tokenizers library, and token files against what was written."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from encore.llm.bpe import token_digests
from encore.llm.token_files import EliasFano, TokenFile, read_token_files, write_token_files

ALPHABET = "aAbs'dtlrevm 1 2\n\té!?.Σ中́ 　\x1c\x85"
ODD = [None, "", " ", "a  ", "I'm x'll ''s 'summer 've", "aaaa aaaaa " + "b" * 3000, "<|endoftext|> a <|endoftext|><|startoftext|>b <|endof", "ΑΣ İ ǅ ß é", "\n\n a 's"]


# Two words of a and b that many sums of powers can't tell apart: each half is the other with a and b exchanged.
TWINS = ["a", "b"]
for _ in range(10):
    TWINS = [TWINS[0] + TWINS[1], TWINS[1] + TWINS[0]]


# Characters of every plane with letters, also those newer than Python's own Unicode tables.
EVERY = ["".join(f"{chr(c)}x" for c in range(start, start + 256)) for start in range(0, 0x32400, 256) if not 0xD800 <= start < 0xE000]


def texts():
    draw = random.Random(5)
    return [*ODD, *TWINS, *EVERY, *("".join(draw.choice(ALPHABET) for _ in range(draw.randrange(50))) for _ in range(600)), *ODD]


def library(name):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, tokenizers.Tokenizer.from_file(path)


def test_merge_rounds_give_the_ids_of_the_library(spark):
    path, tokenizer = library("word_bpe_49k.json")
    found = texts()
    docs = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string").selectExpr("*", "'x' as N_Tokens")
    rows = token_digests(docs, path).collect()
    assert len(rows) == len(found) and token_digests(docs.limit(0), path).count() == 0
    for r in rows:
        ids = tokenizer.encode(found[r.doc_id] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests], found[r.doc_id]


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    path, tokenizer = library("byte_bpe_50k.json")
    found = dict(enumerate(texts(), -20))
    rows = [*found.items(), (None, "left out"), (7, "zz again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as part").repartition(5)
    files = write_token_files(docs, path, 2, str(tmp_path))
    want, start = [], 0
    for number, text in sorted((n, t or "") for n, t in rows if n is not None):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((number, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = sorted(tuple(r) for r in read_token_files(files, str(tmp_path)).collect())
    assert [g for g in got if g[0] != 7] == [w for w in want if w[0] != 7]
    assert sorted(g[2:] for g in got if g[0] == 7) == sorted(w[2:] for w in want if w[0] == 7)

    import pyarrow as pa

    first = files.orderBy("part").first()
    opened = TokenFile(pa.OSFile(os.path.join(tmp_path, first.file)))
    last = len(opened) - 1
    assert opened.document(last)[0] == want[last][0] and len(opened.document(last)[1]) == want[last][2]
    assert read_token_files(write_token_files(docs.limit(0), path, 2, str(tmp_path)), str(tmp_path)).count() == 0


@pytest.mark.parametrize("values", [[0], [0, 0, 0, 5], [3] * 700, range(5000), sorted(random.Random(1).randrange(10**12) for _ in range(3000))])
def test_elias_fano_round_trip_and_size(values):
    values = np.array(values)
    coded = EliasFano.of(values)
    assert (coded.all() == values).all()
    assert all(coded[i] == values[i] for i in range(0, len(values), 7))
    assert 8 * (coded.low.nbytes + coded.high.nbytes) <= len(values) * (2 + np.log2(max(2, values[-1] / len(values) * 2))) + 16
