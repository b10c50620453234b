"""Score texts by how well a model of the corpus predicts their bytes.

The model is context-tree weighting. A byte is eight yes-or-no decisions, and each decision is predicted after the last 0, 1, 2
and more bytes. For every such context the Krichevsky-Trofimov estimate says how likely its own counts are; the weight of
a context is the mean of that and of what the longer contexts below it reach. This mixes all depths, deep ones only where
they tell more. A word-frequency score with add-one smoothing is computed beside it.

Texts travel in blocks. A block asks once for each word and each byte run that its texts hold, and gets the answers back by a
join, so neither the model nor the word counts ever have to fit into one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log10, pi

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import Remembered, slices, text_bytes
from demandflow.sources.tables import materialize

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
EDGE = b"\xff"  # before and after a text; no UTF-8 text holds it
BLOCK_BYTES = 16 << 20
PART = 1 << 20  # bytes of a text, or runs of several, that are worked on at once
WANTED = "keys array<long>, counts array<int>"
BLOCK = "block long, ids array<{}>, learned array<boolean>, sizes array<long>, texts binary, " + WANTED
SCORES = "id {}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"


def word_key(word: bytes) -> int:
    """A negative number for a word; byte runs have positive ones. The empty word is the end of a text."""
    return (xxhash.xxh3_64_intdigest(word) | 1 << 63) - (1 << 64)


def byte_runs(text: bytes, depth: int) -> Iterator[np.ndarray]:
    """Each byte of a text and its end, as a number made of the ``depth`` bytes before it and itself."""
    whole = EDGE * depth + text + EDGE
    for start in range(0, len(text) + 1, PART):
        data = np.frombuffer(whole, np.uint8, min(PART + depth, len(whole) - start), start)
        runs = np.zeros(len(data) - depth, np.int64)
        for k in range(depth + 1):
            runs = runs << 8 | data[k : len(runs) + k]
        yield runs


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64)


class _Block:
    """Texts of one block, and how often each of their words and byte runs occurs in texts to learn from."""

    def __init__(self, depth: int):
        self._depth, self.size = depth, 0
        self._ids, self._learned, self._sizes, self._texts = [], [], [], []
        self._words = (set(), Counter())  # of texts that are only scored, and of those to learn from
        self._open, self._waiting, self._runs = ([], []), 0, []

    def add(self, doc, learn: bool, text: bytes) -> None:
        for values, value in ((self._ids, doc), (self._learned, learn), (self._sizes, len(text)), (self._texts, text)):
            values.append(value)
        self.size += len(text)
        self._words[learn].update([*text.split(), b""])
        for runs in byte_runs(text, self._depth):
            self._open[learn].append(runs)
            self._waiting += len(runs)
            if self._waiting > PART:
                self._count_runs()

    def _count_runs(self) -> None:
        for learn, runs in enumerate(self._open):
            if runs:
                keys, n = np.unique(np.concatenate(runs), return_counts=True)
                self._runs.append((keys, n * learn))
                runs.clear()
        self._waiting = 0

    def row(self, number: int, kind: pa.DataType) -> pa.RecordBatch:
        self._count_runs()
        scored, learned = self._words
        words = np.array([word_key(w) for w in [*learned, *(scored - learned.keys())]], np.int64)
        counts = np.zeros(len(words), np.int64)
        counts[: len(learned)] = list(learned.values())
        keys, n = _summed([(words, counts), *self._runs])
        columns = {"ids": pa.array([self._ids], pa.list_(kind)), "learned": pa.array([self._learned]), "sizes": pa.array([self._sizes]),
                   "texts": pa.array([zstandard.compress(b"".join(self._texts), 1)]),
                   **{c: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for c, v in (("keys", keys), ("counts", n.astype(np.int32)))}}
        return pa.RecordBatch.from_pydict({"block": [number], **columns})


def _pack(depth: int, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, _Block(depth)
        for batch in slices(batches):
            for doc, learn, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                block.add(doc, learn, text.translate(LOWER))
                if block.size >= BLOCK_BYTES:
                    yield block.row(number, kind)
                    number, block = number + 1, _Block(depth)
        yield block.row(number, kind)
    return run


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function of positive numbers, by Stirling's series from x + 8 on."""
    z = x + 8
    series = (z - 0.5) * np.log(z) - z + log(2 * pi) / 2 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum(np.log(x + k) for k in range(8))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov estimate of any one order of so many noes and yeses."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - log(pi)


def decisions(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run the eight nodes of its last byte's decisions after the full context, and what was decided."""
    step, last = np.arange(8), (runs & 255)[:, None]
    return (runs >> 8 << 8)[:, None] | 1 << step | last >> 8 - step, last >> 7 - step & 1


def climb(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, depth: int, top: int):
    """Weigh the nodes from contexts of ``depth`` bytes up to those of ``top`` bytes.

    ``below`` is the summed log-weight of the longer contexts, None at the deepest. Returns for each depth the parents, the chance of
    a yes by the node's own counts, and how much that chance counts against the longer contexts; then the sums for the next depth.
    """
    steps = []
    for length in range(depth, top - 1, -1):
        own = log_estimate(zeros, ones)
        either = own if below is None else np.logaddexp(own, below)
        parents, parent = np.unique(keys & (1 << 8 * length) - 1, return_inverse=True)
        steps.append((parent, (ones + 0.5) / (zeros + ones + 1), np.exp(own - either)))
        total = lambda values, at=parent, n=len(parents): np.bincount(at, values, n)
        keys, zeros, ones, below = parents, total(zeros), total(ones), total(either - (0 if below is None else log(2)))
    return steps, (keys, zeros, ones, below)


def descend(steps: list, chance: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix the chances of a yes from the shortest contexts down; ``left`` is the weight that longer ones still have."""
    for parent, own, share in reversed(steps):
        chance, left = chance[parent] + left[parent] * share * own, left[parent] * (1 - share)
    return chance, left


def _deepest(runs: np.ndarray, n: np.ndarray, depth: int):
    """The nodes after full contexts, climbed to contexts of two bytes."""
    keys, bits = decisions(runs)
    nodes, at = np.unique(keys, return_inverse=True)
    at = at.reshape(keys.shape)
    ones = np.bincount(at.ravel(), (n[:, None] * bits).ravel(), len(nodes))
    zeros = np.bincount(at.ravel(), np.repeat(n, 8), len(nodes)) - ones
    return at, bits, *climb(nodes, zeros, ones, None, depth, 2)


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    columns = [[c.to_numpy() for c in b.columns] for b in batches]
    return tuple(np.concatenate([np.empty(0, np.int64), *(c[k] for c in columns)]) for k in range(2))


def byte_model(runs: DataFrame, depth: int) -> DataFrame:
    """The log10 probability of the last byte of each run (``key``) after the others, learned from the counts ``n``.

    Runs are dealt by the last two bytes of their context, which keeps the nodes of all longer contexts together. The nodes of
    the shorter ones, at most 256 times 255, are finished in the driver and sent to all tasks. A run with ``n`` of zero is only scored.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *_, (keys, *values) = _deepest(*_whole(batches), depth)
        yield pa.RecordBatch.from_arrays([pa.array(keys), *[pa.array(v, pa.float64()) for v in values]], names=["key", "zeros", "ones", "below"])

    dealt = materialize(runs.select("key", "n").repartition(F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))))
    short = dealt.mapInArrow(sums, "key long, zeros double, ones double, below double").groupBy("key").agg(*map(F.sum, ("zeros", "ones", "below")))
    short = short.toPandas().sort_values("key")
    known = short["key"].to_numpy(np.int64)
    steps, _ = climb(known, *[short[f"sum({c})"].to_numpy(float) for c in ("zeros", "ones", "below")], 1, 0)
    chance, left = descend(steps, np.zeros(1), np.ones(1))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = _whole(batches)
        at, bits, steps, (parents, *_) = _deepest(keys, n, depth)
        place = np.searchsorted(known, parents)
        yes = descend(steps, chance[place], left[place])[0][at]
        value = np.log10(np.where(bits == 1, yes, 1 - yes)).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(value, pa.float64())], names=["key", "value"])

    return dealt.mapInArrow(predict, "key long, value double")


class _Values:
    """Values of many known keys, found by a table of hashed places; keys that lost theirs to another one are searched for."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys, self._values, self._place = keys, values, np.zeros(1 << 22, np.int32)
        self._place[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)

    def total(self, keys: np.ndarray) -> float:
        at = self._place[self._slot(keys)]
        other = self._keys[at] != keys
        at[other] = np.searchsorted(self._keys, keys[other])
        return float(self._values[at].sum())


def _score(depth: int, tokens: int, distinct: int, kind: pa.DataType):
    """Score the texts of one block by the answers to its words and byte runs."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("key")
        keys, values = answers.column("key").to_numpy(), answers.column("value").to_numpy()
        first = np.searchsorted(keys, 0)
        count_of = dict(zip(keys[:first].tolist(), values[:first].tolist(), strict=True))
        runs_of = _Values(keys[first:], values[first:])
        base = Remembered(lambda word: log10((count_of[word_key(word)] + 1) / (tokens + distinct + 1)))
        unknown = log10(1 / (tokens + distinct + 1))
        out = []
        for block in blocks.to_pylist():
            texts, at = memoryview(zstandard.decompress(block["texts"])), 0
            for doc, learned, size in zip(block["ids"], block["learned"], block["sizes"], strict=True):
                text, at = bytes(texts[at : at + size]), at + size
                words = list(map(base.__getitem__, [*text.split(), b""]))
                score = sum(map(runs_of.total, byte_runs(text, depth)))
                out.append((doc, learned, len(words), len(words) - words.count(unknown), tokens, sum(words), score, -score / log10(2) / (size + 1)))
        kinds = [kind, pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        names = [c.split()[0] for c in SCORES.split(", ")]
        return pa.table([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], names=names)
    return run


def score_texts(docs: DataFrame, learn: Column | None = None, depth: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, with A-Z in small letters.

    The model and the word counts come from the rows where ``learn`` holds, by default all. ``depth`` (2 to 6) is the longest context in bytes.

    Returns one row per input row: the id, ``learned``, ``n_tokens`` (words and one end), ``n_known`` of them that occur in the
    texts to learn from, ``train_tokens`` there, ``base_score`` by word frequencies with add-one smoothing, ``score`` by the byte model,
    the end of the text included, and ``bits_per_byte``, its code length. A null text is empty. Copies of a row count
    each. Without any text to learn from every decision has an even chance. Words are compared by 63-bit hashes.
    """
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    given = docs.select(F.col(doc_id).alias("id"), learn.alias("learn"), text_bytes(text).alias("text"))
    name, kind = given.schema["id"].dataType.simpleString(), given.select("id").limit(0).toArrow().schema.field(0).type
    blocks = materialize(given.mapInArrow(_pack(depth, kind), BLOCK.format(name)))
    asked = blocks.select("block", F.explode(F.arrays_zip("keys", "counts")).alias("k")).select("block", "k.*")
    counts = materialize(asked.groupBy(F.col("keys").alias("key")).agg(F.sum("counts").alias("n")))
    words = counts.where("key < 0")
    size = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    values = words.select("key", F.col("n").cast("double").alias("value")).union(byte_model(counts.where("key >= 0"), depth))
    answers = blocks.select("block", F.explode("keys").alias("key")).join(values, "key").select(F.col("block").alias("asker"), "key", "value")
    texts = blocks.where(F.size("ids") > 0).drop("keys", "counts")
    work = _score(depth, size[0] or 0, size[1], kind)
    scored = texts.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(work, SCORES.format(name))
    return scored.withColumnRenamed("id", doc_id)
