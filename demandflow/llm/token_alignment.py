"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, so each gives an ascending list of token ends. Merging the two lists shows which
tokens overlap and where both cut. The merge is split along its diagonals: a binary search finds how many ends of each
list come before a given number of merged ends, which divides the work into equal pieces that need nothing from each
other but the one end before them. That end also tells whether two tokens that end together lie in different pieces, so
the groups between common cuts come out whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import Remembered, slices, text_bytes, with_table
from demandflow.llm.byte_bpe import SPLIT_PATTERN
from demandflow.sources.tables import materialize

PIECE = 1 << 16  # merged ends in a piece
PAIRS = 4_000_000  # links held before they are counted


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the others moved up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(moved)}


class TokenPair:
    """Two tokenizers over one text: A byte-level, given as JSON, and B a sentence-piece model."""

    def __init__(self, a_json: bytes, b_model: bytes):
        byte_of = byte_characters()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in json.loads(a_json)["model"]["vocab"].items() if all(c in byte_of for c in token)}
        special = {t["content"].encode() for t in json.loads(a_json)["added_tokens"]}
        self._a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for t, i in ranks.items() if t not in special}, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        raw = re.compile("<0x([0-9A-F]{2})>")
        self.b_bytes = [bytes.fromhex(m[1]) if self._b.is_byte(i) and (m := raw.fullmatch(p)) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_size, self.b_size = max(ranks.values()) + 1, len(pieces)
        self.a_length, self.b_length = np.zeros(self.a_size, np.int64), np.array([len(p) for p in self.b_bytes])
        self.a_length[list(ranks.values())] = [len(t) for t in ranks]
        #: How a token is written in a group: first if others of its kind follow, then as the last one.
        self.names = [f"{i}{end}" for size, ends in ((self.a_size, ",|"), (self.b_size, ",;")) for end in ends for i in range(size)]

        #: If no piece of B goes on after a space, words between single spaces can be encoded alone, and are remembered.
        self._by_word = all("▁" not in p.lstrip("▁") for p in pieces)
        self._words = Remembered(self._encoded, limit=200_000)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B for a space and ``text``; none if the text is empty or the tokens don't give these bytes again."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not text:
            return none
        words = text.split(" ")
        alone = self._by_word and all(words) and not any(w[0].isspace() or w[-1].isspace() for w in words)
        a, b = map(b"".join, zip(*map(self._words.__getitem__, words), strict=True)) if alone else self._encoded(text)
        a, b = np.frombuffer(a, np.uint32).astype(np.int64), np.frombuffer(b, np.uint32).astype(np.int64)
        whole = f" {text}".encode("utf-8", "replace")
        same = b"".join(map(self.b_bytes.__getitem__, b.tolist())) == whole and self.a_length[a].sum() == len(whole)
        return (a, b) if same else none

    def _encoded(self, text: str) -> tuple[bytes, bytes]:
        """Packed ids of A and B for a space and ``text``."""
        return array("I", self._a.encode_ordinary(f" {text}")).tobytes(), array("I", self._b.encode(text)).tobytes()


def diagonal_cut(a: np.ndarray, b: np.ndarray, merged: int) -> tuple[int, int]:
    """How many ends of ``a`` and of ``b`` are among the first ``merged`` ones; of equal ends that of ``a`` comes first."""
    low, high = max(0, merged - len(b)), min(merged, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[merged - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low, merged - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens of two lists of ends, and of the tokens that end together."""
    cuts = [diagonal_cut(a, b, k) for k in [*range(0, len(a) + len(b), piece), len(a) + len(b)]]
    links, common = [], []
    for (i0, j0), (i1, j1) in pairwise(cuts):
        before = max(i0 - 1, 0)
        x, y = a[before:i1], b[j0:j1]
        under = np.searchsorted(x, y)
        tied = x[np.minimum(under, len(x) - 1)] == y if len(x) else np.zeros(len(y), bool)
        alone = np.flatnonzero(~tied)  # a link at a common end was found at the end of the A token
        links.append((np.concatenate([np.arange(i0, i1), before + under[alone]]),
                      np.concatenate([j0 + np.searchsorted(y, a[i0:i1]), j0 + alone])))
        common.append((before + under[tied], j0 + np.flatnonzero(tied)))
    join = lambda parts, k: np.concatenate([p[k] for p in parts]) if parts else np.empty(0, np.int64)
    return join(links, 0), join(links, 1), join(common, 0), join(common, 1)


def groups_text(pair: TokenPair, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
    """The ids between common cuts, such as ``5,6|7;8|9,10``: those of A, then those of B."""
    i, j = np.arange(len(a)), np.arange(len(b))
    order = np.empty(len(a) + len(b), np.int64)
    first_b = np.append(0, last_b + 1)
    group = np.searchsorted(last_a, i)
    order[i + first_b[group]] = a + pair.a_size * (last_a[group] == i)
    group = np.searchsorted(last_b, j)
    order[j + last_a[group] + 1] = 2 * pair.a_size + b + pair.b_size * (last_b[group] == j)
    return "".join(map(pair.names.__getitem__, order.tolist()))[:-1]


@lru_cache(maxsize=1)
def _pair_for(a_json: bytes, b_model: bytes) -> TokenPair:
    """One pair of tokenizers per worker process, kept between tasks."""
    return TokenPair(a_json, b_model)


class Alignment:
    """The tokens of both tokenizers for every document, and what follows from them."""

    def __init__(self, docs: DataFrame, a_json: bytes, b_model: bytes, doc_id: str = "doc_id", text: str = "text"):
        """Encode every whole text once; the ids are kept in the shared checkpoint folder, two bytes each where they fit."""
        self._models = docs.sparkSession.sparkContext.broadcast((a_json, b_model))
        self._doc_id, models = doc_id, self._models

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair = _pair_for(*models.value)
            for batch in slices(batches, 200):
                ids = [pair.encode(t.decode("utf-8", "replace")) for t in batch.column(1).to_pylist()]
                packed = [pa.array([x[k].astype(_width(size)).tobytes() for x in ids], pa.binary()) for k, size in enumerate((pair.a_size, pair.b_size))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *packed], names=["id", "a", "b"])

        given = docs.select(F.col(doc_id).alias("id"), text_bytes(text).alias("text"))
        self._kind = given.schema["id"].dataType.simpleString()
        tokens = given.mapInArrow(run, f"id {self._kind}, a binary, b binary")
        self.tokens = materialize(tokens.select(F.monotonically_increasing_id().alias("row"), "*"))

    def _each(self, columns: list[str], work, schema: str) -> DataFrame:
        """``work`` gets the tokenizer pair and batches of ``columns`` with the ids of every document."""
        models = self._models

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair = _pair_for(*models.value)
            unpack = lambda column, size: [np.frombuffer(x, _width(size)).astype(np.int64) for x in column.to_pylist()]
            yield from work(pair, ((b, list(zip(unpack(b.column("a"), pair.a_size), unpack(b.column("b"), pair.b_size), strict=True)))
                                   for b in slices(batches)))

        return self.tokens.select(*columns, "a", "b").mapInArrow(run, schema)

    def groups(self) -> DataFrame:
        """Per document: ``row``, the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``, the ids between common cuts."""
        def work(pair, batches):
            for batch, docs in batches:
                numbers, texts = [], []
                for a, b in docs:
                    i, _, last_a, last_b = overlaps(np.cumsum(pair.a_length[a]), np.cumsum(pair.b_length[b]))
                    numbers.append((len(a), len(b), len(last_a), len(i)))
                    texts.append(groups_text(pair, a, b, last_a, last_b) if len(a) else "")
                columns = [pa.array([n[k] for n in numbers], pa.int64()) for k in range(4)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns, pa.array(texts, pa.string())],
                                                 names=["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups"])

        schema = f"row long, id {self._kind}, n_a long, n_b long, n_groups long, n_links long, groups string"
        return self._each(["row", "id"], work, schema).withColumnRenamed("id", self._doc_id)

    def pair_counts(self) -> DataFrame:
        """How many links of the corpus hold each pair of ids: ``a``, ``b``, ``count``, and whether that is the most for ``b``."""
        def work(pair, batches):
            def counted(held):
                found, n = np.unique(np.concatenate(held), return_counts=True)
                return pa.RecordBatch.from_arrays([pa.array(found // pair.b_size), pa.array(found % pair.b_size), pa.array(n)], names=["a", "b", "n"])

            held, size = [], 0
            for _, docs in batches:
                for a, b in docs:
                    held.append(_links(pair, a, b))
                    size += len(held[-1])
                    if size > PAIRS:
                        yield counted(held)
                        held, size = [], 0
            if held:
                yield counted(held)

        counts = self._each([], work, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("count"))
        counts = materialize(counts)
        most = counts.groupBy("b").agg(F.max("count").alias("most"))  # at most one row for each id of B
        return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))

    def link_strength(self, counts: DataFrame) -> DataFrame:
        """Per ``row`` with links: ``n_best`` links whose pair is the most frequent of its B id, and ``count_sum`` over all links."""
        def work(pair, batches):
            for batch, docs in batches:
                found = [np.unique(_links(pair, a, b), return_counts=True) for a, b in docs]
                links, n = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
                rows = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(links // pair.b_size), pa.array(links % pair.b_size), pa.array(n)],
                                                 names=["row", "a", "b", "n"])

        links = self._each(["row"], work, "row long, a long, b long, n long")
        return with_table(links, materialize(counts), ["a", "b"], rows=2_000_000).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))


def _width(size: int) -> str:
    """The smallest number type for ids below ``size``."""
    return "<u2" if size <= 1 << 16 else "<u4"


def _links(pair: TokenPair, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Every link of a document as one number."""
    i, j, *_ = overlaps(np.cumsum(pair.a_length[a]), np.cumsum(pair.b_length[b]))
    return a[i] * pair.b_size + b[j]
