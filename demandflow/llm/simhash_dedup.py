"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into so few segments that, for two fingerprints within the distance, one segment differs
by at most one bit. Every segment is indexed once per bit with that bit left out; fingerprints that share such
a signature are verified, and linked fingerprints form components. Only distinct fingerprints are compared, so
exact copies cost nothing, and signatures that only one fingerprint has never leave the first count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.llm.batches import slices, text_bytes
from demandflow.llm.components import connected_components
from demandflow.sources.tables import materialize

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash over the XXH64 (seed 42) of all word shingles, repeats included.

    A-Z are lower-cased; a bit is set if it is set in over half the hashes. A text shorter than a shingle is one
    shingle, a text without words has fingerprint zero.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = map(b" ".join, zip(*[words[k:] for k in range(shingle)], strict=False)) if n > 1 else [b" ".join(words)]
    hash_of, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = np.fromiter((hash_of(s, 42) for s in joined), np.uint64, n)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Id and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc", "fingerprint"])

    given = docs.select(F.col(doc_id).alias("doc"), text_bytes(text).alias("text"))
    return given.mapInArrow(run, f"doc {given.schema['doc'].dataType.simpleString()}, fingerprint long").withColumnRenamed("doc", doc_id)


def _signatures(distance: int) -> Column:
    """One signature per segment and left-out bit: segment and bit number beside the remaining bits.

    ``distance // 2 + 1`` segments: if each differed by two bits or more, the whole would exceed the distance.
    """
    segments, out = distance // 2 + 1, []
    borders = [64 * k // segments for k in range(segments + 1)]
    for k, (low, high) in enumerate(zip(borders, borders[1:], strict=False)):
        mask = (1 << high) - (1 << low)
        for bit in range(low, high):
            left = mask & ~(1 << bit)
            left -= (left >> 63) << 64
            out.append(F.struct(F.lit(bit).alias("bit"), F.col("f").bitwiseAND(F.lit(left)).alias("rest")))
    return F.array(*out)


def _signed(bits: int) -> int:
    """The 64 bits as a signed number."""
    return bits - ((bits >> 63) << 64)


def _surroundings(distance: int) -> Column:
    """All values around a fingerprint that another one shares exactly if it is within the distance.

    Two fingerprints that differ in 2r bits meet halfway, where each has r bits changed. For an odd distance one of
    the differing bits is left out first. With a distance of 2 these are the fingerprint and its 64 neighbours.
    """
    out = []
    for blank in range(64) if distance % 2 else [64]:
        keep = _signed((1 << 64) - 1 - (1 << blank) % (1 << 64))
        others = [b for b in range(64) if b != blank]
        for n in range(distance // 2 + 1):
            changes = (_signed(sum(1 << b for b in bits)) for bits in combinations(others, n))
            out += [f"named_struct('bit', {blank}, 'keep', {keep}L, 'change', {x}L)" for x in changes]
    masks = F.expr(f"array({', '.join(out)})")
    return F.transform(masks, lambda m: F.struct(m["bit"].alias("bit"), F.col("f").bitwiseXOR(m["change"]).bitwiseAND(m["keep"]).alias("rest")))


def linked_fingerprints(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of the column ``f`` that differ in at most ``distance`` bits, or links that join them.

    A signature with two fingerprints is a pair to verify. The fingerprints of larger groups are indexed by the
    values halfway to any partner, whose equality is exact: all that share a value link to the smallest of them,
    so no group gives all its pairs and the work grows with the number of fingerprints.
    """
    # Few small partitions would each be multiplied by the signatures. A given number of them stays as it is, but Spark leaves out a
    # step that deals rows by a column they are already dealt by, so they are dealt by its hash.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = distinct.repartition(tasks, F.xxhash64("f"))
    signed = distinct.select("f", F.explode(_signatures(distance)).alias("s")).select("f", "s.*")
    groups = signed.groupBy("bit", "rest").agg(F.count("*").alias("n"), F.min("f").alias("a"), F.max("f").alias("b"))
    groups = materialize(groups.where("n > 1"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = groups.where("n = 2").select("a", "b").where(near)
    crowded = signed.join(groups.where("n > 2").select("bit", "rest"), ["bit", "rest"], "left_semi").select("f").distinct()
    exact = crowded.repartition(tasks, F.xxhash64("f")).select("f", F.explode(_surroundings(distance)).alias("s")).select("f", "s.*")
    stars = exact.groupBy("bit", "rest").agg(F.min("f").alias("a"), F.collect_set("f").alias("all")).where(F.size("all") > 1)
    stars = stars.select("a", F.explode("all").alias("b")).where("a <> b")
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    in the group. Texts without words share fingerprint zero. A null text is empty; a row without an id gets the
    group of its fingerprint, and a null group if no row of it has an id.
    """
    prints = materialize(fingerprints(docs, shingle, doc_id, text))
    smallest = prints.groupBy(F.col("fingerprint").alias("f")).agg(F.min(doc_id).alias("first"))
    components = connected_components(linked_fingerprints(smallest.select("f"), distance))
    labels = smallest.join(components, F.col("f") == F.col("node"), "left")
    group = F.coalesce("component", "f").alias("group")
    labels = materialize(labels.select("f", group, "first"))
    first = labels.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = labels.join(first, "group").select(F.col("f").alias("fingerprint"), "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(labels, "fingerprint").select(doc_id, digits.alias("fingerprint"), "component_id")
