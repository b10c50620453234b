"""A document quality filter that weighs each text's own evidence against the record of its site.

A logistic classifier over the shape of a text gives the evidence of the document. Sites are a hierarchy of
hosts and paths: the expected share of good documents of a host is shrunk towards the corpus, that of a path
towards its host, each the more the fewer documents it has. The strength of both priors is estimated from how
much sites really differ. All of it is grouped sums, so a host with most of the documents is one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import slices, text_bytes
from demandflow.sources.tables import materialize

LETTERS = bytes(c for c in range(256) if chr(c).isascii() and chr(c).isalpha() or c >= 128)
CAPITALS = bytes(range(65, 91))
SPACES, MARKS = b" \t\n\x0b\x0c\r", b".,;:'\"()-?"
NAMES = ("bias", "words", "word length", "letters", "capitals", "odd signs", "repeats", "distinct words", "long words", "bars")


def shape(text: bytes) -> list[float]:
    """What a text looks like, without regard to its words: shares of signs, capitals, repeats and the like."""
    words, size = text.split(), max(len(text), 1)
    n = max(len(words), 1)
    distinct = len(set(words))
    letters = size - len(text.translate(None, LETTERS))
    odd = len(text.translate(None, LETTERS + SPACES + MARKS))
    return [1.0, np.log1p(len(words)) / 5, min(size / n, 50) / 10, letters / size, (size - len(text.translate(None, CAPITALS))) / max(letters, 1),
            10 * odd / size, sum(map(eq, words, words[1:])) / n, distinct / n, (distinct + 5) / (n + 5) ** 0.8, 10 * text.count(b"|") / n]


def shapes(docs: DataFrame, doc_id: str, text: str, host: Column, path: Column) -> DataFrame:
    """Id, host, path and shape of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = pa.array([shape(t) for t in batch.column(3).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], values], names=["id", "host", "path", "shape"])

    given = docs.select(F.col(doc_id).alias("id"), host.cast("string").alias("host"), path.cast("string").alias("path"), text_bytes(text).alias("text"))
    return given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, host string, path string, shape array<double>")


@dataclass
class ShapeModel:
    """Logistic weights over squared and plain shape values; ``prior`` is the share of good documents it was fitted on."""

    weights: list[float]
    prior: float

    def probability(self, values: Column) -> Column:
        """Probability that a document of this shape is good."""
        n = len(NAMES)
        odds = sum((values[k] * (self.weights[k] + values[k] * self.weights[n + k]) for k in range(1, n)), F.lit(self.weights[0]))
        return 1 / (1 + F.exp(-odds))


def fit(values: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> ShapeModel:
    """Logistic regression by Newton steps."""
    x = np.hstack([values, values**2])
    w, n = np.zeros(x.shape[1]), max(len(good), 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x / n + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (good - p) / n - penalty * w)
    w[0] += w[len(NAMES)]
    return ShapeModel([float(v) for v in w], float(np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)))


def _strength(groups: DataFrame, rate: Column, mean: Column) -> Column:
    """Prior weight in documents from the spread of the rates between groups, after that of chance; 2 to 1000."""
    chance = F.sum(mean * (1 - mean)) / F.sum("n")
    spread = F.sum(F.col("n") * (rate - mean) ** 2) / F.sum("n")
    real = F.greatest(spread - chance, F.lit(1e-6))
    found = groups.agg((F.sum(F.col("n") * mean * (1 - mean)) / F.sum("n") / real - 1).alias("s")).first()["s"]
    return F.lit(float(min(max(found if found is not None else 2.0, 2.0), 1000.0)))


def good_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, least: float = 0.5, sample: int = 20_000,
                   doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The documents whose posterior probability of being good is at least ``least``.

    ``labels`` holds an id and a 0/1 label; the classifier is fitted on at most ``sample`` labelled documents, chosen
    by a hash of the id, while the site rates take in every document. Returns one row per kept row: the id,
    ``host``, ``path``, ``evidence`` (the classifier's probability), ``host_rate``, ``path_rate`` (without the
    document itself) and ``quality``, the posterior. Null hosts or paths form one group each; a null text is empty.
    """
    seen = materialize(shapes(docs, doc_id, text, F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))))
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("y")).dropna().dropDuplicates(["id"])
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = seen.join(chosen, "id").select("id", "shape", "y").toPandas().sort_values("id")
    model = fit(np.array(rows["shape"].tolist()).reshape(-1, len(NAMES)), rows["y"].to_numpy(float))
    scored = seen.select("id", "host", "path", model.probability(F.col("shape")).alias("evidence"))
    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = F.lit(total if total is not None else model.prior)
    weight = _strength(hosts, F.col("good") / F.col("n"), mean)
    hosts = hosts.select("host", ((weight * mean + F.col("good")) / (weight + F.col("n"))).alias("host_rate"))
    paths = paths.join(hosts, "host")
    weight = _strength(paths, F.col("good") / F.col("n"), F.col("host_rate"))
    # Written, so that the join deals out its rows anew and can split a host with most of the documents.
    out = scored.join(materialize(paths), ["host", "path"])
    others = (weight * F.col("host_rate") + F.col("good") - F.col("evidence")) / (weight + F.col("n") - 1)
    clipped = lambda c: F.least(F.greatest(c, F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = lambda c: clipped(c) / (1 - clipped(c))
    posterior = odds(F.col("evidence")) * odds(F.col("path_rate")) / odds(F.lit(model.prior))
    out = out.withColumn("path_rate", others).withColumn("quality", posterior / (1 + posterior))
    return out.where(F.col("quality") >= least).select(F.col("id").alias(doc_id), "host", "path", "evidence", "host_rate", "path_rate", "quality")
