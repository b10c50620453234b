"""Remove word passages that already occur earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Tasks pack the hashes of many documents
into one row per hash range, so the shuffle moves about ten bytes a window; each range then finds for every
hash the first place in the corpus, and all later places are removed. Overlapping windows merge into maximal
intervals. A window repeated within one batch leaves the task once, so a passage that fills the corpus does
not gather in one place.

Two different windows are taken for equal if their 64-bit hashes agree; with n windows this happens to about
one window in 2**64 / n.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import Remembered, by_key, from_planes, planes, slices, text_bytes

BASE = 0x9E3779B97F4A7C15  # odd, so that powers have inverses modulo 2**64
WINDOWS_A_RANGE = 4_000_000
WORDS_A_PACKET = 1_000_000
PACKETS = "range long, settled boolean, hashes binary, docs binary, counts binary, starts binary"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Polynomial hash modulo 2**64 of every run of ``window`` word hashes, by differences of prefix sums."""
    n = len(words) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64)])
    hashes = (sums[window:] - sums[:-window]) * _powers(pow(BASE, -1, 1 << 64), n)
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _packets(docs: list[int], hashes: list[np.ndarray], bits: int) -> Iterator[dict]:
    """One row per hash range, with the first place of each hash; later places come as settled rows.

    ``docs`` ascend, so that the order of places in a packet is that of the corpus.
    """
    sizes = np.array([len(h) for h in hashes])
    every = np.concatenate(hashes)
    doc = np.repeat(np.arange(len(docs)), sizes)
    start = (np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint32)
    ids = np.array(docs, np.int64)
    order = np.argsort(every, kind="stable")
    later = np.zeros(len(every), bool)
    same_as_before = every[order[1:]] == every[order[:-1]]
    # A copy of a row has the same id and the same places; neither is later than the other.
    later[order[1:]] = same_as_before
    for settled, chosen in ((False, np.flatnonzero(~later)), (True, np.flatnonzero(later))):
        ranges = (every[chosen] >> np.uint64(64 - bits)).astype(np.int64)
        if settled:
            ranges[:] = int(ids[0]) % (1 << bits)
        by_range = chosen[np.argsort(ranges, kind="stable")]
        borders = np.cumsum(np.bincount(ranges, minlength=1 << bits)) if len(chosen) else []
        begin = 0
        for r, end in enumerate(borders):
            if end > begin:
                part = by_range[begin:end]
                which, counts = np.unique(doc[part], return_counts=True)
                yield {"range": r, "settled": settled, "docs": planes(ids[which]), "counts": planes(counts.astype(np.uint32)),
                       "hashes": b"" if settled else planes(every[part], -((bits - 64) // 8)), "starts": planes(start[part])}
            begin = end


def _hash_task(window: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("range", pa.int64()), ("settled", pa.bool_()), *[(c, pa.binary()) for c in ("hashes", "docs", "counts", "starts")]])
        word_hash = Remembered(xxhash.xxh3_64_intdigest)
        held: dict[int, np.ndarray] = {}
        total = 0

        def flush():
            docs = sorted(held)
            return pa.RecordBatch.from_pylist(list(_packets(docs, [held[d] for d in docs], bits)), schema)

        for batch in slices(batches):
            for doc, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                words = text.split()
                if len(words) >= window:
                    values = np.fromiter(map(word_hash.__getitem__, words), np.uint64, len(words))
                    held[doc] = window_hashes(values, window)
                    total += len(words)
                if total >= WORDS_A_PACKET:
                    yield flush()
                    held, total = {}, 0
        if held:
            yield flush()
    return run


def _places(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(from_planes(row["docs"], "i8"), from_planes(row["counts"], "u4")), from_planes(row["starts"], "u4")


def _find_later(bits: int, parts: int):
    """For each hash range: the places of every hash but its first, packed by groups of documents."""
    width = -((bits - 64) // 8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int64()), ("docs", pa.binary()), ("counts", pa.binary()), ("starts", pa.binary())])
        for _, rows in by_key(batches, "range"):
            found = [_places(r) for r in rows if r["settled"]]
            open_rows = [r for r in rows if not r["settled"]]
            if open_rows:
                hashes = np.concatenate([from_planes(r["hashes"], "u8", width) for r in open_rows])
                places = [_places(r) for r in open_rows]
                doc, start = np.concatenate([p[0] for p in places]), np.concatenate([p[1] for p in places])
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                again = hashes[1:] == hashes[:-1]
                repeated = np.zeros(len(order), bool)
                repeated[1:] |= again
                repeated[:-1] |= again
                hashes, order = hashes[repeated], order[repeated]
                order = order[np.lexsort((start[order], doc[order], hashes))]
                hashes = np.sort(hashes)
                doc, start = doc[order], start[order]
                new = np.ones(len(order), bool)
                new[1:] = hashes[1:] != hashes[:-1]
                first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
                later = (doc != doc[first]) | (start != start[first])
                found.append((doc[later], start[later]))
            doc, start = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
            part = doc % parts
            order = np.lexsort((start, doc, part))
            doc, start, part = doc[order], start[order], part[order]
            out = []
            for p in np.unique(part):
                a, b = np.searchsorted(part, [p, p + 1])
                ids, counts = np.unique(doc[a:b], return_counts=True)
                out.append({"part": int(p), "docs": planes(ids), "counts": planes(counts.astype(np.uint32)), "starts": planes(start[a:b])})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
    return run


def _merge_intervals(window: int):
    """Maximal intervals [begin, end) of words covered by the windows of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc", pa.int64()), ("begins", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])
        for _, rows in by_key(batches, "part"):
            places = [_places(r) for r in rows]
            doc, start = np.concatenate([p[0] for p in places]), np.concatenate([p[1] for p in places]).astype(np.int64)
            order = np.lexsort((start, doc))
            doc, start = doc[order], start[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + window)
            begins, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(doc)) - 1
            ids, first, counts = np.unique(doc[begins], return_index=True, return_counts=True)
            offsets = pa.array(np.append(first, len(begins)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.ListArray.from_arrays(offsets, pa.array(start[begins])),
                pa.ListArray.from_arrays(offsets, pa.array(start[last] + window))], schema=schema)
    return run


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        *kept, texts, begins, ends = batch.columns
        n_words, n_removed, out = [], [], []
        for text, b, e in zip(texts.to_pylist(), begins.to_pylist(), ends.to_pylist(), strict=True):
            words = text.split()
            n_words.append(len(words))
            for x, y in zip(reversed(b or ()), reversed(e or ()), strict=True):
                del words[x:y]
            n_removed.append(n_words[-1] - len(words))
            out.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(out, pa.binary())],
            names=[*batch.schema.names[: len(kept)], "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts earlier in the corpus.

    Words are runs of characters other than ASCII white space. "Earlier" means a smaller document id, or a
    smaller position in the same document; windows are judged on the texts as given. Returns one row per input
    row: the id, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space. A null or empty
    text has no words. Copies of a row (same id and text) count as one document and get the same result; rows
    without an id cannot be ordered, so they are neither compared nor changed.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(doc_id).cast("long").alias("doc"), text_bytes(text).alias("text"))
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(8, math.ceil(math.log2(size / 5 / WINDOWS_A_RANGE + 1)))
    parts = 4 * max(1 << bits, int(spark.conf.get("spark.sql.shuffle.partitions")))
    packets = given.where("doc is not null").mapInArrow(_hash_task(window, bits), PACKETS)
    later = packets.repartition("range").sortWithinPartitions("range").mapInArrow(
        _find_later(bits, parts), "part long, docs binary, counts binary, starts binary")
    intervals = later.repartition("part").sortWithinPartitions("part").mapInArrow(
        _merge_intervals(window), "doc long, begins array<long>, ends array<long>")
    cut = given.join(intervals, "doc", "left").select("doc", "text", "begins", "ends")
    out = cut.mapInArrow(_cut_words, "doc long, n_words long, n_removed long, kept binary")
    return out.select(F.col("doc").alias(doc_id), "n_words", "n_removed", F.col("kept").cast("string").alias("text"))
