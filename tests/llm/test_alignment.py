"""Aligned tokens against both tokenizer libraries and a plain search for overlaps."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import reduce
from hashlib import sha256
from random import Random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from encore.llm import alignment

DIR = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = (os.path.join(DIR, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    None, "", " ", "  ", "a", "a ", "Hello world, it's fine.", "two  blanks\n  after a\tbreak \n", "no-break  space　   wide",
    "<s> </s> <unk> <0x41> <|endoftext|>", "block ▁ sign", "\x00 null \x1f control \x7f del", "naïve café Ωμέγα 日本語の文 😀👍🏽 x", "½ ١٢٣ 12345 a1b2",
    "Hello world, it's fine.", "the cat the cat the cat", "x" * 5000, " lead",
]


@pytest.fixture(scope="module")
def tokenizers():
    with open(FIRST, encoding="utf-8") as a, open(SECOND, "rb") as b:
        return alignment.Tokenizers(a.read(), b.read())


def plain(texts, tokenizers):
    a = Tokenizer.from_file(FIRST)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    found = []
    for text in texts:
        want = b" " + (text or "").encode()
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelt = [[table[i] for i in x] for table, x in zip((tokenizers.a_bytes, tokenizers.b_bytes), ids, strict=True)]
        if any(b"".join(x) != want for x in spelt):
            ids = spelt = ([], [])
        spans = [[(sum(map(len, x[:i])), sum(map(len, x[: i + 1]))) for i in range(len(x))] for x in spelt]
        links = [(i, j) for i, (s, e) in zip(ids[0], spans[0], strict=True) for j, (t, f) in zip(ids[1], spans[1], strict=True) if s < f and t < e]
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = []
        for start, end in zip([0, *ends], ends, strict=False):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(x, y, strict=True) if start <= s and e <= end) for x, y in zip(ids, spans, strict=True)))
        found.append((*map(len, ids), len(groups), links, ";".join(groups)))
    times = Counter(link for *_, links, _ in found for link in links)
    most = defaultdict(int)
    for (_, j), n in times.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, n, len(links), sum(times[x] == most[x[1]] for x in links), sum(times[x] for x in links), sha256(g.encode()).hexdigest() if g else "") for n_a, n_b, n, links, g in found]


def test_any_division_gives_the_same_tokens(tokenizers):
    random = Random(5)
    for text in filter(None, TEXTS):
        data = b" " + text.encode()
        whole = alignment.Fragment.read(data, tokenizers).whole(tokenizers)
        direct, _, _ = tokenizers.encode(alignment.pa.array([data.decode()]))
        assert whole.a.tolist() == direct.ids.tolist()
        for _ in range(10):
            at = sorted(random.choices(range(len(data) + 1), k=5))
            parts = [alignment.Fragment.read(data[i:j], tokenizers) for i, j in zip([0, *at], [*at, len(data)], strict=True)]
            left = reduce(lambda x, y: x.joined(y, tokenizers), parts)
            right = reduce(lambda y, x: x.joined(y, tokenizers), reversed(parts))
            for found in (left.whole(tokenizers), right.whole(tokenizers)):
                assert (found.a.tolist(), found.b.tolist(), found.right) == (whole.a.tolist(), whole.b.tolist(), whole.right)


@pytest.mark.parametrize("size", [1 << 16, 7])
def test_counts_and_groups(spark, tokenizers, monkeypatch, size):
    """With ranges of seven bytes, nearly every text is shared among tasks."""
    monkeypatch.setattr(alignment, "RANGE_BYTES", size)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)
    texts = [*TEXTS, "long words and short ones " * 300]
    ids = [*range(len(texts) - 1), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, links string").repartition(3)
    got = alignment.link_counts(docs, FIRST, SECOND)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = [(i, *row) for i, row in zip(ids, plain(texts, tokenizers), strict=True)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_counts(docs, FIRST, SECOND).collect() == []
