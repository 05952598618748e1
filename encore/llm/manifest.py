"""A Merkle tree over all documents, with a proof for each.

A document's leaf is the SHA-256 of its fields. Every three neighbouring nodes are hashed to one,
level by level: first the documents of each source, in the order of their ids, up to the source's own
root, then the roots of all sources. A proof holds a node's neighbours at every level, and leads from
a leaf to the root of the whole table.

Leaves are proved in blocks. A block works out which nodes it can't derive from its own leaves,
each of them once however many proofs need it; these are fetched by one join. From them and its
leaves it derives all nodes that its proofs share, and then writes out each proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.shared import table, written

#: Children of a node.
FAN = 3
#: Levels that a task builds at once; a block has as many leaves as a node so far above them.
LEVELS = 8
#: The tree over the roots of all sources. Those of the sources begin with other characters.
_TOP = "top"
_PROOF = "array<struct<before: string, after: string>>"
_NODE = pa.schema([("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("at", pa.int64()), ("digest", pa.string())])


def leaf_digest(text: Column) -> Column:
    """SHA-256 of a document's fields with ``text`` for its text, each led by its length in bytes; a null one is a dash."""
    fields = (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    values = (x.cast("string") for x in fields)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` sorted within each ``tree``, as parts of it, and where the parts begin.

    A row's place in its tree is ``row`` plus its part's ``shift``; ``size`` counts the tree's rows.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(ranged.withColumn("row", F.monotonically_increasing_id()), "numbered-leaves")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return rows, parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))


def _parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i : i + FAN]).encode()).hexdigest() for i in range(0, len(digests), FAN)]


def _built(block: pa.Table, levels: int) -> pa.Table:
    """The nodes above those of a block, up to the root or the next block's level."""
    block = block.sort_by("at")
    tree, size, base, at = (block.column(c)[0].as_py() for c in ("tree", "size", "level", "at"))
    digests, rows = block.column("digest").to_pylist(), []
    for level in range(base + 1, base + levels + 1):
        if size <= FAN ** (level - 1):
            break
        digests, at = _parents(digests), at // FAN
        rows += [(tree, size, level, at + i, digest) for i, digest in enumerate(digests)]
    return pa.Table.from_pylist([dict(zip(_NODE.names, r, strict=True)) for r in rows], _NODE)


def _nodes(leaves: DataFrame, levels: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, size, at, digest), leaves included, with their ``level``."""

    def build(block: pa.Table) -> pa.Table:
        return _built(block, levels)

    made = leaves.select("tree", "size", F.lit(0).alias("level"), "at", "digest")
    found, most = made, made.agg(F.max("size")).first()[0] or 0
    for base in count(0, levels):
        if most <= FAN**base:
            return found
        below = made.where((F.col("level") == base) & (F.col("size") > FAN**base))
        blocks = below.groupBy("tree", F.floor(F.col("at") / FAN**levels))
        made = written(blocks.applyInArrow(build, "tree string, size long, level int, at long, digest string"), "tree-nodes")
        found = found.union(made)
    raise AssertionError


def missing_nodes(known: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each level below the root, the nodes that can't be derived from the ``known`` leaves and the nodes named before."""
    while size > 1:
        runs = np.unique(known // FAN)
        children = (runs[:, None] * FAN + np.arange(FAN)).ravel()
        yield np.setdiff1d(children[children < size], known)
        known, size = runs, -(-size // FAN)


def _climb(known: np.ndarray, digests: list[str], size: int, fetched: dict[int, tuple[np.ndarray, list[str]]]) -> tuple[list[tuple[list[str], list[str], np.ndarray]], str]:
    """The way from some nodes of a tree to its root.

    For each level: what stands before and after every node in its run, and the number there of
    each node that the way began with; at last the root.
    """
    steps, own = [], np.arange(len(known))
    for level in count():
        if size == 1:
            return steps, digests[0]
        at, more = fetched.get(level, (known[:0], []))
        every = np.concatenate([known, at])
        order = np.argsort(every)
        every, digests = every[order], [*digests, *more]
        digests = [digests[i] for i in order]
        cuts = np.flatnonzero(np.diff(every // FAN, prepend=-1))
        before, after, parents = [], [], []
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(every)], strict=True):
            run = digests[start:end]
            before += ["".join(run[:i]) for i in range(end - start)]
            after += ["".join(run[i + 1 :]) for i in range(end - start)]
            parents += _parents(run)
        place = np.searchsorted(every, known[own])
        steps.append((before, after, place))
        own = np.searchsorted(cuts, place, "right") - 1
        known, digests, size = every[cuts] // FAN, parents, -(-size // FAN)
    raise AssertionError


def prove_documents(docs: DataFrame, also: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """Each document's leaf and its proof: doc_id, leaf, subroot, root and ``proof``.

    A proof has a step for each level from the leaf to the root: the digests ``before`` and
    ``after`` the node among those that are hashed together. ``also`` names more columns to
    return, computed from ``docs``. A task builds ``levels`` levels at once. A null source comes before all others, a null ``doc_id``
    before all others of its source; rows that repeat an id are leaves of their own, in the
    order of their digests. A table without rows gives none. Extra columns are ignored.
    """
    also = also or {}
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))  # keeps the order of the sources
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(F.col("text")).alias("digest"), F.struct(F.lit(0), *(c.alias(n) for n, c in also.items())).alias("also"))
    leaves, parts = _numbered(leaves, "doc_id", "digest")
    tops, top_parts = _numbered(parts.select(F.lit(_TOP).alias("tree"), F.col("tree").alias("source")).distinct(), "source")
    place = (F.col("row") + F.col("shift")).alias("at")
    tops = tops.join(top_parts, ["tree", "part"]).select(F.col("source").alias("tree"), F.col("size").alias("trees"), place.alias("tree_at"))
    leaves = leaves.join(parts.join(tops, "tree"), ["tree", "part"]).select("tree", "size", place, "trees", "tree_at", "doc_id", "digest", "also")

    nodes = _nodes(leaves, levels)
    roots = nodes.where(F.col("size") <= F.pow(F.lit(FAN), "level")).join(tops, "tree")
    nodes = nodes.union(_nodes(roots.select(F.lit(_TOP).alias("tree"), F.col("trees").alias("size"), F.col("tree_at").alias("at"), "digest"), levels))

    def request(group: pa.Table) -> pa.Table:
        name, size, trees, tree_at, block = (group.column(c)[0].as_py() for c in ("tree", "size", "trees", "tree_at", "block"))
        ways = ((name, np.unique(group.column("at").to_numpy()), size), (_TOP, np.array([tree_at]), trees))
        wanted = [(of, level, at) for of, known, n in ways for level, some in enumerate(missing_nodes(known, n)) for at in some.tolist()]
        of, levels, at = zip(*wanted, strict=True) if wanted else ((), (), ())
        return pa.table({"tree": pa.array([name] * len(at), pa.string()), "block": pa.array([block] * len(at), pa.int64()), "of": pa.array(of, pa.string()), "level": pa.array(levels, pa.int32()), "at": pa.array(at, pa.int64())})

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("at")
        name, size, trees, tree_at = (leaves.column(c)[0].as_py() for c in ("tree", "size", "trees", "tree_at"))
        found: dict[str, dict[int, tuple[list[int], list[str]]]] = {name: {}, _TOP: {}}
        for of, level, at, digest in zip(*(fetched.column(c).to_pylist() for c in ("of", "level", "at", "digest")), strict=True):
            positions, digests = found[of].setdefault(level, ([], []))
            positions.append(at)
            digests.append(digest)
        arrays = {of: {level: (np.array(at), digests) for level, (at, digests) in levels.items()} for of, levels in found.items()}
        steps, subroot = _climb(leaves.column("at").to_numpy(), leaves.column("digest").to_pylist(), size, arrays[name])
        above, root = _climb(np.array([tree_at]), [subroot], trees, arrays[_TOP])
        n = leaves.num_rows
        steps += [(before, after, np.repeat(at, n)) for before, after, at in above]
        # The steps of all levels one after another, and for each leaf the numbers of its own.
        starts = np.cumsum([0, *(len(before) for before, _, _ in steps)])
        own = np.stack([start + at for start, (_, _, at) in zip(starts, steps, strict=False)], 1).ravel() if steps else np.zeros(0, int)
        sides = (pa.array([x for step in steps for x in step[side]], pa.string()).take(pa.array(own)) for side in (0, 1))
        proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(steps), pa.int32()), pa.StructArray.from_arrays(list(sides), ["before", "after"]))
        columns = {c: leaves.column(c) for c in ("doc_id", "also", "digest")}
        return pa.table({**columns, "subroot": pa.array([subroot] * n, pa.string()), "root": pa.array([root] * n, pa.string()), "proof": proof})

    leaves = leaves.withColumn("block", F.floor(F.col("at") / FAN**levels))
    wanted = leaves.select("tree", "block", "at", "size", "trees", "tree_at").groupBy("tree", "block")
    wanted = wanted.applyInArrow(request, "tree string, block long, of string, level int, at long")
    fetched = wanted.join(nodes.select(F.col("tree").alias("of"), "level", "at", "digest"), ["of", "level", "at"])
    kind = leaves.schema["also"].dataType.simpleString()
    proofs = leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
    proofs = proofs.applyInArrow(expand, f"doc_id long, also {kind}, digest string, subroot string, root string, proof {_PROOF}")
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *(F.col(f"also.{n}") for n in also))


def folded(leaf: Column, proof: str = "proof") -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def tried_proofs(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Every document's proof, tried on the document itself or, for about half of them, on one without line breaks.

    ``verified`` tells whether the proof leads to the root; it must fail where a line break is gone.
    """
    joined = leaf_digest(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    proofs = prove_documents(docs, {"tried": F.when(altered, joined).otherwise(leaf_digest(F.col("text")))}, levels)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("tried")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The tried proofs of all documents."""
    return tried_proofs(table(spark, folder, "documents"))
