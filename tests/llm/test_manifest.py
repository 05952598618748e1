"""Merkle trees and proofs against a plain recursive computation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from encore.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over some nodes, and for each of them its siblings level by level with its place among them."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            run = nodes[i // 3 * 3 : i // 3 * 3 + 3]
            way.append((run[: i % 3], run[i % 3 + 1 :]))
        at = [i // 3 for i in at]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for s in order:
        sources[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = [climb([leaf(r) for r in sources[s]]) for s in order]
    root, above = climb([t[0] for t in trees])
    out = []
    for s, (subroot, ways), rest in zip(order, trees, above, strict=True):
        for row, way in zip(sources[s], ways, strict=True):
            steps = way + rest
            tried = row
            if row[0] is not None and row[4] is not None and crc32(str(row[0]).encode()) % 2 == 0:
                tried = (*row[:4], row[4].replace("\n", ""))
            at = leaf(tried)
            for before, after in steps:
                at = digest(*before, at, *after)
            proof = digest(*("".join(before + after) for before, after in steps))
            out.append((row[0], leaf(row), subroot, root, proof, at, at == root))
    return sorted(out, key=str)


def documents(sizes):
    ids = iter(range(10_000))
    return [(next(ids), s, "en" if n % 5 else None, n, f"text\n{n}" if n % 3 else f"text {n}") for s, size in sizes.items() for n in range(size)]


CASES = {
    "one document": documents({"a": 1}),
    "one source": documents({"a": 10}),
    "many sources": documents({None: 3, "": 4, "b": 700, "a": 28, "é": 1, "Z": 27, "top": 2}),
    "odd rows": [*documents({"a": 5}), (None, "a", None, None, None), (None, "a", "x", None, ""), (3, "a", "en", 1, "again"), (3, "a", "en", 1, "again"), (9, None, None, None, "é\n" * 50_000)],
}


@pytest.mark.parametrize(("name", "levels"), [*((name, 2) for name in CASES), ("many sources", 8)])
def test_proofs(spark, name, levels):
    docs = spark.createDataFrame([(*r, 1, "x") for r in CASES[name]], SCHEMA + ", size long, tree string").repartition(4)
    got = manifest.tried_proofs(docs, levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(CASES[name])


def test_no_documents(spark):
    assert manifest.prove_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fewest_nodes_for_some_leaves():
    """Leaves 0 and 4 of ten: the rest of their runs, then the third run's and the last leaf's node."""
    assert [x.tolist() for x in manifest.missing_nodes(np.array([0, 4]), 10)] == [[1, 2, 3, 5], [2], [1]]
