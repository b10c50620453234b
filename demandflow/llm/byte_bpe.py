"""Byte-level byte-pair encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern and each piece is encoded on its own. An automaton over
the vocabulary finds the longest token at every byte; the encoder walks the piece with these tokens and
steps back to shorter ones wherever two neighbours would not stay apart under the merge rules. Whether two
tokens stay apart is remembered per pair, and a position that cannot be a token border is tried once, so
the work is linear in the length of the piece and the ids are those of the plain merge procedure.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import Remembered, bytes_of, slices

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairCoder:
    """Encoder and decoder for one vocabulary of byte tokens with merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._cut = regex.compile(pattern).findall
        self._finder = ahocorasick.Automaton()
        for token, i in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (len(token), i))
        self._finder.make_automaton()
        top = max(ranks.values(), default=-1) + 1
        self._size, self._shorter = [0] * top, [-1] * top  # by token: its length, and the longest token it starts with
        for token, i in ranks.items():
            self._size[i] = len(token)
            self._shorter[i] = next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), -1)
        self._apart = Remembered(self.stay_apart, limit=300_000)  # by pair of tokens
        self._pieces = Remembered(self._packed, limit=200_000)
        self._words = Remembered(self._packed_word, limit=200_000)

    def encode(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers."""
        first, *words = text.split(" ")
        packed = list(map(self._words.__getitem__, words))
        if None in packed or first[-1:].isspace():
            return self._joined(text)
        return self._joined(first) + b"".join(packed)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._cut(text)))

    def _packed_word(self, word: str) -> bytes | None:
        """Ids of a space and ``word``. A single space between other characters always starts a new piece of the
        split pattern, so words can be encoded alone; None where white space meets the border."""
        return None if not word or word[0].isspace() or word[-1].isspace() else self._joined(" " + word)

    def _packed(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        whole = self.ranks.get(data)
        return array("I", self.encode_piece(data) if whole is None else [whole]).tobytes()

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece, by backtracking from the longest token at each position."""
        letters = data.decode("latin-1")  # one character for each byte
        greedy = [token for _, (_, token) in self._finder.iter_long(letters)]
        if all(map(self._apart.__getitem__, zip(greedy, greedy[1:], strict=False))):
            return greedy  # an encoding is unique, so neighbours that all stay apart settle it
        size_of, shorter, apart, longest = self._size, self._shorter, self._apart, self._finder.iter_long
        end = len(data)
        no_border = bytearray(end + 1)
        ids = [-1]
        at, option = 0, greedy[0]
        while True:
            while option >= 0:
                after = at + size_of[option]
                if not no_border[after] and (not at or apart[ids[-1], option]):
                    break
                option = shorter[option]
            if option >= 0:
                ids.append(option)
                at = after
                if at == end:
                    return ids[1:]
                option = next(longest(letters, at))[1][1]
            else:
                no_border[at] = 1
                last = ids.pop()
                at -= size_of[last]
                option = shorter[last]

    def stay_apart(self, pair: tuple[int, int]) -> bool:
        """True if merging the joined bytes of two tokens gives just these two tokens again."""
        left, right = pair
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def merge(self, data: bytes) -> list[int]:
        """Plain merges, lowest rank first and leftmost among equals; used on two tokens at a time."""
        rank_of, none = self.ranks.get, len(self.ranks) + (1 << 32)
        parts = [data[i : i + 1] for i in range(len(data))]
        costs = [rank_of(data[i : i + 2], none) for i in range(len(data) - 1)]
        while costs and (best := min(costs)) < none:
            i = costs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = rank_of(parts[i - 1] + parts[i], none)
            if i < len(costs):
                costs[i] = rank_of(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and rank from the lines ``<base64 token> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(maxsize=1)
def coder_for(content: bytes, pattern: str = SPLIT_PATTERN) -> BytePairCoder:
    """One coder per worker process, kept between tasks."""
    return BytePairCoder(parse_ranks(content), pattern)


def _added(df: DataFrame, source: str, works: dict, content: bytes) -> DataFrame:
    """``df`` with binary columns, each made by its work from the one before, the first from the bytes of ``source``.

    All are made in one pass, and the source goes to the tasks once.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(content)
    kept = [c for c in df.columns if c not in works]
    names = [*kept, *works]
    read = source if source in kept else names[len(kept)]
    empty = [F.lit(None).cast("binary").alias(c) for c in works]
    if source not in kept:
        empty[0] = F.col(source).cast("binary").alias(read)
    given = df.select(*[F.col(f"`{c}`") for c in kept], *empty)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(vocabulary.value)
        for batch in slices(batches):
            values, made = bytes_of(batch.column(read)), []
            for work in works.values():
                values = [work(coder, v) for v in values]
                made.append(pa.array(values, pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], names=names)

    return given.mapInArrow(run, given.schema)


def _encoded(coder: BytePairCoder, text: bytes) -> bytes:
    return coder.encode(text.decode("utf-8", "replace"))


def encode(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the packed token ids of every whole text.

    ``vocabulary`` is the content of a rank file; being a fixed vocabulary it is sent to every task. Ids are
    little-endian unsigned 32-bit integers. A null or empty text gives an empty value, bytes that are no valid
    UTF-8 count as U+FFFD, other columns stay, and an existing column named like ``ids`` is replaced.
    """
    return _added(docs, text, {ids: _encoded}, vocabulary)


def decode(docs: DataFrame, vocabulary: bytes, ids: str = "ids", target: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give an empty value."""
    return _added(docs, ids, {target: BytePairCoder.decode}, vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "ids", target: str = "decoded") -> DataFrame:
    """``encode`` followed by ``decode``, in one pass."""
    return _added(docs, text, {ids: _encoded, target: BytePairCoder.decode}, vocabulary)
