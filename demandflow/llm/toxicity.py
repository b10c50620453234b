"""Toxic documents and the sentences that make them so, learned from document labels alone.

A document is toxic if at least one sentence is: the probabilities of its sentences combine by noisy-or. The
sentence model is logistic over words and the beginnings of words, and its weights are fitted so that the
combined probability agrees with the labels; no sentence labels exist.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import Remembered, bytes_of, slices, text_bytes

BEGINNINGS = (4, 5, 6, 7)  # lengths in bytes
# ASCII letters lower-cased, sentence ends turned into line breaks, other ASCII punctuation into spaces.
PLAIN = bytes(10 if c in b".!?\n" else c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
SENTENCE = re.compile(rb"[^.!?\n]+")


def features(word: bytes) -> list[bytes]:
    """The word itself and its beginnings, marked by a leading ``^``."""
    return [word, *(b"^" + word[:n] for n in BEGINNINGS if len(word) >= n)]


def sentences(text: bytes) -> list[set[bytes]]:
    """The distinct words of every non-empty run between sentence ends, in order."""
    return [set(s.split()) for s in text.translate(PLAIN).split(b"\n") if s]


@dataclass
class SentenceModel:
    """Weights of a logistic sentence model; ``bias`` is the log-odds of a sentence without known features."""

    weights: dict[bytes, float]
    bias: float

    def scorer(self) -> Remembered:
        weight = self.weights.get
        return Remembered(lambda word: sum(weight(f, 0.0) for f in features(word)), limit=200_000)

    def sentence_odds(self, text: bytes, words: Remembered) -> list[float]:
        """Log-odds of every non-empty run between sentence ends, in order."""
        return [self.bias + sum(map(words.__getitem__, s)) for s in sentences(text)]


def noisy_or(odds: list[float]) -> float:
    """Probability that at least one of the sentences is toxic; ``fit`` combines them in the same way.

    Each sentence's chance is divided by their number, so that length alone makes no document toxic, while many slightly
    toxic sentences add up.
    """
    share = log(len(odds))
    odds = [x - share for x in odds]
    return 1 - exp(-sum(log1p(exp(x)) if x < 30 else x for x in odds))


def fit(texts: list[bytes], toxic: np.ndarray, steps: int = 100, rate: float = 0.15, penalty: float = 1e-4,
        counts: tuple[int, int] | None = None) -> SentenceModel:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    ``counts`` says how many clean and toxic documents the given ones stand for, by default themselves.
    Features of fewer than three documents are left out. Weights start at zero, the bias at log-odds -4.
    """
    spread = [Counter(), Counter()]
    for text, y in zip(texts, toxic, strict=True):
        spread[int(y)].update({f for w in set().union(*sentences(text)) for f in features(w)})
    n = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
    telling = {f for f in {*spread[0], *spread[1]} if spread[0][f] + spread[1][f] >= 3
               and abs(spread[1][f] / n[1] - spread[0][f] / n[0]) > 2 * ((spread[0][f] + spread[1][f]) / n.sum() / n.min()) ** 0.5}
    names = sorted(telling)
    number = {f: k for k, f in enumerate(names)}
    known = Remembered(lambda word: [number[f] for f in features(word) if f in number])
    sentence, feature, owner = array("q"), array("q"), array("q")
    for k, text in enumerate(texts):
        for words in sentences(text):
            found = [f for w in words for f in known[w]]
            sentence.extend([len(owner)] * len(found))
            feature.extend(found)
            owner.append(k)
    sentence, feature, owner = (np.array(x, np.int64) for x in (sentence, feature, owner))
    share_of = np.log(np.bincount(owner, minlength=len(texts)))[owner] if len(owner) else np.empty(0)
    y, w, bias = toxic.astype(float), np.zeros(len(names)), -4.0
    share = (np.array(n if counts is None else counts) / n)[toxic.astype(int)]
    share = share / max(share.sum(), 1e-9)
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        odds = bias - share_of + np.bincount(sentence, w[feature], len(owner))
        total = np.maximum(np.bincount(owner, np.logaddexp(0, odds), len(texts)), 1e-9)
        pull = ((1 - y) - y / np.expm1(np.minimum(total, 500))) * share
        slope = pull[owner] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(feature, slope[sentence], len(names)) + penalty * w / 10, slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    return SentenceModel({f: float(v) for f, v in zip(names, w, strict=True) if abs(v) > 1e-3}, float(bias))


def train(docs: DataFrame, labels: DataFrame, most_of_a_class: int = 2000, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic") -> SentenceModel:
    """Fit a sentence model on at most ``most_of_a_class`` documents of each label, chosen by a hash of the id.

    Each class weighs as much as it has labels, so that the probabilities do not depend on the size of the sample.
    ``labels`` holds an id and a 0/1 label; rows with a null in either are ignored, as are ids without a document.
    With no labelled document of some class, the model calls nothing toxic (or everything, if all labels are 1).
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y")).dropna().dropDuplicates(["id"])
    chosen = [known.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(most_of_a_class) for y in (0, 1)]
    given = docs.select(F.col(doc_id).alias("id"), text_bytes(text).alias("text"))
    sample = given.join(F.broadcast(chosen[0].union(chosen[1])), "id").toPandas().drop_duplicates("id").sort_values("id")
    if sample["y"].nunique() < 2:
        return SentenceModel({}, 30.0 if sample["y"].eq(1).any() else -30.0)
    size = {r.y: r["count"] for r in known.groupBy("y").count().collect()}
    return fit([bytes(t) for t in sample["text"]], sample["y"].to_numpy(), counts=(size[0], size[1]))


def score(docs: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """Toxicity of every whole text and the sentences behind it.

    Returns every input row with ``score`` from 0 to 1 and ``offending`` added (replacing columns of these names):
    the sentences that are toxic themselves, with their byte offsets and probability of a half or more. A null or
    empty text has no sentence and scores 0, unless the model calls everything toxic.
    """
    kept = [c for c in docs.columns if c not in ("score", "offending")]
    spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))
    read = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = model.scorer()
        for batch in slices(batches):
            scores, found = [], []
            for t in bytes_of(batch.column(read)):
                odds = model.sentence_odds(t, words)
                scores.append(noisy_or(odds or [-30.0 if model.bias < 0 else model.bias]))
                bad = [k for k, x in enumerate(odds) if x >= 0]
                places = [m.span() for m in SENTENCE.finditer(t)] if bad else []
                found.append([{"begin": places[k][0], "end": places[k][1], "probability": 1 / (1 + exp(-odds[k]))} for k in bad])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(found, spans)], names=[*kept, "score", "offending"])

    given = docs.select(*[F.col(f"`{c}`") for c in kept])
    none = F.array().cast("array<struct<begin: long, end: long, probability: double>>")
    return given.mapInArrow(run, given.withColumns({"score": F.lit(None).cast("double"), "offending": F.when(F.lit(False), none)}).schema)
