"""Drop lines that very many documents share.

Distinct lines are counted by the number of documents that hold them. A sharded index keeps, for every distinct
line, a short fingerprint and the count in arrays addressed by a minimal perfect hash. Documents send the hashes
of their lines, packed, to the shards and get back the numbers of the lines to drop; no line text is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import from_planes, planes, slices, text_bytes, with_table
from demandflow.llm.perfect_hash import PerfectHash
from demandflow.sources.tables import materialize

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
LINES_A_SHARD = 500_000
SALTS = 4  # least number of tasks that read a shard
LINES_A_TASK = 4_000_000  # a shard whose lines occur more often gets further tasks
INDEX = "shard int, bits binary, sizes array<long>, marks binary, counts binary"


def _key(line: bytes, shortest: int) -> int:
    key = line.strip(b" \t\n\x0b\x0c\r").translate(LOWER)
    if len(key) < shortest or shortest > 1 and len(key.decode("utf-8", "replace")) < shortest:
        return 0
    return xxhash.xxh3_64_intdigest(key) or 1


def _line_hashes(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes = [np.array([_key(x, shortest) for x in t.split(b"\n")], np.uint64).view(np.int64)
                      for t in batch.column(1).to_pylist()]
            offsets = pa.array(np.cumsum([0, *map(len, hashes)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(hashes)))],
                                             names=["row", "lines"])
    return run


def build_index(counts: DataFrame) -> DataFrame:
    """One row per shard from the distinct ``line`` hashes and their document counts ``n``."""
    shards = counts.count() // LINES_A_SHARD + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["line"].to_numpy(np.int64).view(np.uint64)
        perfect = PerfectHash.build(keys)
        place = perfect(keys)
        marks, totals = np.empty(len(keys), np.uint32), np.empty(len(keys), np.uint32)
        marks[place] = keys >> np.uint64(32)
        totals[place] = np.minimum(group["n"].to_numpy(np.int64), 0xFFFFFFFF)
        bits, sizes = perfect.dump()
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "bits": [bits], "sizes": [sizes],
                             "marks": [marks.tobytes()], "counts": [totals.tobytes()]})

    return counts.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(build, INDEX)


def _packets(shards: int):
    """The line hashes of many documents, packed per shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, 5000)):
            lines, sizes = batch.column(1), np.diff(batch.column(1).offsets.to_numpy())
            hashes = lines.flatten().to_numpy()
            rows = np.repeat(batch.column(0).to_numpy(), sizes)
            at = (np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint32)
            used = np.flatnonzero(hashes)
            shard = hashes[used] % shards
            used, shard = used[np.argsort(shard, kind="stable")], np.sort(shard)
            found, begins = np.unique(shard, return_index=True)
            parts = np.split(used, begins[1:])
            if len(found):
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(found, pa.int32()), "number": pa.array(found + number, pa.int64()),
                    "rows": [planes(rows[p]) for p in parts], "at": [planes(at[p]) for p in parts],
                    "lines": [planes(hashes[p]) for p in parts]})
    return run


def _probe(threshold: int):
    """Read packets against the index row that comes first in each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        perfect = marks = counts = None
        for batch in slices(batches, 20):
            for r in batch.to_pylist():
                if r["bits"] is not None:
                    perfect = PerfectHash.load(r["bits"], r["sizes"])
                    marks, counts = np.frombuffer(r["marks"], np.uint32), np.frombuffer(r["counts"], np.uint32)
                    continue
                keys = from_planes(r["lines"], "u8")
                place = perfect(keys)
                common = (place >= 0) & (marks[place] == keys >> np.uint64(32)) & (counts[place] >= threshold)
                if common.any():
                    yield pa.RecordBatch.from_arrays([pa.array(from_planes(r["rows"], "i8")[common]),
                                                      pa.array(from_planes(r["at"], "u4")[common].astype(np.int32))], names=["row", "at"])
    return run


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n_lines, n_dropped, kept = [], [], []
        for text, drop in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines = text.split(b"\n")
            n_lines.append(len(lines))
            gone = set(drop or ())
            n_dropped.append(len(gone))
            kept.append(b"\n".join([x for k, x in enumerate(lines) if k not in gone]) if gone else text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                                          pa.array(kept, pa.binary())], names=["rest", "n_lines", "n_dropped", "kept"])


def drop_common_lines(docs: DataFrame, documents: int = 10, shortest: int = 1, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Drop every line whose key occurs in at least ``documents`` documents, in all of them.

    Texts split at ``\\n``. The key of a line is the line without ASCII white space at its ends and with A-Z
    lower-cased; keys of fewer than ``shortest`` code points are never dropped. Returns every input row
    with ``text`` replaced by the other lines, joined by ``\\n``, and with ``n_lines`` before dropping and ``n_dropped``
    added (existing columns of these names are replaced). A null or empty
    text is one empty line. Copies of a row (same id and text) count as one document; rows without an id count by
    their text. Lines are compared by 64-bit hashes.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    given = docs.select(F.xxhash64(doc_id, text).alias("row"), F.struct(*others).alias("rest"), text_bytes(text).alias("text"))
    hashed = given.select("row", "text").mapInArrow(_line_hashes(shortest), "row long, lines array<long>")
    hashed = materialize(hashed.dropDuplicates(["row"]))
    counts = hashed.select(F.explode(F.array_distinct("lines")).alias("line")).where("line <> 0").groupBy("line")
    counts = materialize(counts.agg(F.count("*").alias("n")))
    shards = counts.count() // LINES_A_SHARD + 1
    packets = hashed.mapInArrow(_packets(shards), "shard int, number long, rows binary, at binary, lines binary")
    # Each shard is read by as many tasks as the occurrences of its lines need, so a very common line is spread.
    tasks = counts.groupBy(F.pmod("line", F.lit(shards)).cast("int").alias("shard")).agg(
        (F.lit(SALTS) + F.floor(F.sum("n") / LINES_A_TASK)).cast("int").alias("tasks"))
    tasks = materialize(tasks)
    packets = with_table(packets, tasks, ["shard"]).withColumn("salt", F.pmod("number", "tasks").cast("int")).drop("number", "tasks")
    index = with_table(build_index(counts), tasks, ["shard"])
    index = index.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
    sent = index.unionByName(packets, allowMissingColumns=True).repartition("shard", "salt")
    sent = sent.sortWithinPartitions("shard", "salt", F.col("bits").isNull())
    common = sent.mapInArrow(_probe(documents), "row long, at int").groupBy("row").agg(F.collect_list("at").alias("drop"))
    cut = given.join(common, "row", "left").select("rest", "text", "drop")
    out = cut.mapInArrow(_drop_lines, f"rest {cut.schema['rest'].dataType.simpleString()}, n_lines long, n_dropped long, kept binary")
    return out.select("rest.*", F.col("kept").cast("string").alias(text), "n_lines", "n_dropped")
