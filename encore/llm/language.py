"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads short segments of a text, one byte after another from both ends, and labels
every position with a probability for each language; a document's probabilities are the mean
over all positions of its segments. Segments are words (longer ones are cut), read with a blank
on either side. Most words occur again and again, so a worker reads each distinct one once and
counts its labels as often as it occurs. The network is trained here, in numpy,
by backpropagation through time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import added, table
from encore.llm.text import Memory, append_columns, gather, mix, sliced, word_hashes, words

SEGMENT = 24  #: bytes of a segment at most
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Weights by name, for each direction: x (byte to gates), h (state to gates), n (state to candidate)."""

    labels: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, labels: list[str], hidden: int, draw: np.random.Generator) -> Network:
        shapes = {"x": (256, 3 * hidden), "h": (hidden, 2 * hidden), "n": (hidden, hidden)}
        weights = {f"{way}{k}": draw.normal(0, 0.3 if k == "x" else hidden**-0.5, shape) for way in "fb" for k, shape in shapes.items()}
        weights |= {"out": draw.normal(0, hidden**-0.5, (2 * hidden, len(labels))), "bias": np.zeros(len(labels))}
        return cls(labels, {k: w.astype(np.float32) for k, w in weights.items()})

    def states(self, way: str, data: np.ndarray, steps: list[tuple[np.ndarray, ...]] | None = None) -> np.ndarray:
        """State after each byte of the segments (rows of equal length); ``steps`` gets what training needs."""
        into, gates, inner = (self.weights[way + k] for k in "xhn")
        size = len(inner)
        state = np.zeros((len(data), size), np.float32)
        out = np.empty((*data.shape, size), np.float32)
        for t in range(data.shape[1]) if way == "f" else reversed(range(data.shape[1])):
            given = into[data[:, t]]
            both = _sigmoid(given[:, : 2 * size] + state @ gates)
            keep, reset = both[:, :size], both[:, size:]
            new = np.tanh(given[:, 2 * size :] + (reset * state) @ inner)
            if steps is not None:
                steps.append((t, state, keep, reset, new))
            state = keep * state + (1 - keep) * new
            out[:, t] = state
        return out

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probability of each language at each position."""
        logits = np.concatenate([self.states("f", data), self.states("b", data)], 2) @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(2, keepdims=True))
        return odds / odds.sum(2, keepdims=True)

    def gradients(self, data: np.ndarray, wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions and its gradients, by backpropagation through time."""
        steps: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.states(way, data, steps[way]) for way in "fb"], 2)
        logits = states @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(2, keepdims=True))
        error = odds / odds.sum(2, keepdims=True)
        rows = np.arange(len(data))
        loss = -float(np.log(error[rows, :, wanted] + 1e-9).mean())
        error[rows, :, wanted] -= 1
        error /= data.size
        found = {"out": np.einsum("nth,ntl->hl", states, error), "bias": error.sum((0, 1))}
        back = error @ self.weights["out"].T
        size = back.shape[2] // 2
        for way, above in (("f", back[:, :, :size]), ("b", back[:, :, size:])):
            gates, inner = self.weights[f"{way}h"], self.weights[f"{way}n"]
            grads = {k: np.zeros_like(self.weights[way + k]) for k in "xhn"}
            later = np.zeros((len(data), size), np.float32)
            for t, state, keep, reset, new in reversed(steps[way]):
                total = above[:, t] + later
                to_new = total * (1 - keep) * (1 - new**2)
                through = to_new @ inner.T
                to_gates = np.concatenate([total * (state - new) * keep * (1 - keep), through * state * reset * (1 - reset)], 1)
                later = total * keep + through * reset + to_gates @ gates.T
                np.add.at(grads["x"], data[:, t], np.concatenate([to_gates, to_new], 1))
                grads["h"] += state.T @ to_gates
                grads["n"] += (reset * state).T @ to_new
            found |= {way + k: g for k, g in grads.items()}
        return loss, found


def train(texts: list[str], labels: list[str], hidden: int = 16, steps: int = 500, batch: int = 384, seed: int = 7) -> Network:
    """Fit a network to labelled texts. Each step takes segments of one length, drawn as often as they occur."""
    draw = np.random.default_rng(seed)
    network = Network.fresh(sorted(set(labels)), hidden, draw)
    number = {x: i for i, x in enumerate(network.labels)}
    counts: Counter[tuple[bytes, int]] = Counter()
    weight = Counter()
    for text, label in zip(texts, labels, strict=True):
        for word in text.encode().split():
            for at in range(0, len(word), SEGMENT):
                counts[word[at : at + SEGMENT], number[label]] += 1
                weight[number[label]] += 1
    lengths: dict[int, list[tuple[bytes, int]]] = {}
    for segment, label in counts:
        lengths.setdefault(len(segment), []).append((segment, label))
    groups = []
    for group in lengths.values():
        data = np.array([np.frombuffer(b" " + s + b" ", np.uint8) for s, _ in group])
        wanted = np.array([label for _, label in group])
        often = np.array([counts[x] / weight[x[1]] for x in group])  # languages count alike
        groups.append((data, wanted, often / often.sum(), often.sum() * data.shape[1]))
    share = np.array([g[3] for g in groups]) if groups else np.zeros(0)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in network.weights.items()}
    for step in range(1, steps + 1 if groups else 1):
        data, wanted, often, _ = groups[draw.choice(len(groups), p=share / share.sum())]
        some = draw.choice(len(data), batch, p=often)
        _, found = network.gradients(data[some], wanted[some])
        for k, g in found.items():
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            rate = 0.02 * min(1.0, 2 - 2 * step / (steps + 1))
            network.weights[k] -= (rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def predict(network: Network, texts: pa.Array, known: Memory) -> tuple[np.ndarray, np.ndarray]:
    """Number of the likeliest language of each text, or -1 without letters, and its probability.

    ``known`` keeps the sums of labels of each segment that this network has read.
    """
    w = words(texts)
    # Words longer than a segment are cut into several.
    pieces = -(-(w.ends - w.starts) // SEGMENT)
    order = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(w.starts, pieces) + order * SEGMENT
    lengths = np.minimum(np.repeat(w.ends, pieces) - starts, SEGMENT)
    row = np.repeat(w.row, pieces)
    hashes = word_hashes(mix(np.arange(1, 257, dtype=np.uint64))[w.data], starts, starts + lengths)
    keys, example, number = np.unique(hashes, return_index=True, return_inverse=True)
    new = known.unknown(keys)
    example = example[new]
    sums = np.zeros((len(example), len(network.labels)), np.float32)
    size = lengths[example]
    for length in np.unique(size):
        which = np.flatnonzero(size == length)
        for at in range(0, len(which), 4096):
            some = which[at : at + 4096]
            data = np.full((len(some), length + 2), 0x20, np.uint8)
            data[:, 1:-1] = gather(w.data, starts[example[some]], lengths[example[some]]).reshape(-1, length)
            sums[some] = network.label(data).sum(1)
    known.learn(keys[new], sums)
    sums = known[keys]
    total = np.stack([np.bincount(row, sums[number, k], len(texts)) for k in range(len(network.labels))], 1)
    positions = np.bincount(row, lengths + 2, len(texts))
    chance = total / np.maximum(positions, 1)[:, None]
    letters = np.zeros(len(w.data) + 1, np.int64)
    np.cumsum(((w.data | 32) >= ord("a")) & ((w.data | 32) <= ord("z")), out=letters[1:])
    some_letter = letters[w.offsets[1:]] > letters[w.offsets[:-1]]
    for i in np.flatnonzero(~some_letter & (positions > 0)):
        some_letter[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return np.where(some_letter, chance.argmax(1), -1), np.where(some_letter, chance.max(1), 0.0).clip(0, 1)


def labelled_sample(docs: DataFrame, each: int = 250, size: int = 20_000) -> tuple[list[str], list[str]]:
    """About ``each`` labelled texts of every language for training.

    Of a text with more than ``size`` bytes, about as many are taken in words from all over it.
    The choice goes by hashes, so it is the same at every run.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], []
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))))
    drawn = (F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) + F.lit(0.5)) / (1 << 20)
    pieces = F.regexp_extract_all("text", F.lit(rf"\S{{1,{SEGMENT}}}"), F.lit(0))
    some = F.filter(pieces, lambda piece, at: F.pmod(F.xxhash64(piece, at), F.octet_length("text")) < size)
    text = F.when(F.octet_length("text") > size, F.array_join(some, " ")).otherwise(F.col("text"))
    rows = known.where(drawn < share[F.col("lang")]).select(text.alias("text"), "lang").orderBy("lang", "text").collect()
    return [r.text for r in rows], [r.lang for r in rows]


def identify_languages(docs: DataFrame, network: Network) -> DataFrame:
    """Each row of ``docs`` with ``lang_pred`` and ``score``, judged by its whole text alone.

    The score is the mean probability of the language over all positions. A text that is null or
    has no letter gets ``und`` and 0, as do all texts if the network knows no language. Columns
    that bear a name of the result are replaced, others stay.
    """
    docs = docs.drop("lang_pred", "score")
    if not network.labels:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memory()
        names = np.array([*shared.value.labels, UNKNOWN], object)
        for batch in sliced(batches, "text", 1 << 22):
            best, score = predict(shared.value, batch.column("text"), known)
            yield append_columns(batch, ["lang_pred", "score"], [pa.array(names[best], pa.string()), score])

    return docs.mapInArrow(label, added(docs, "lang_pred string, score double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a network trained on a sample of the four fifths not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = train(*labelled_sample(docs.where(~held_out)))
    found = identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
