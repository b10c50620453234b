"""A Merkle manifest of a table: one digest for all rows, a proof for each row, and what a changed row does to it.

Every row is a leaf. The leaves of a group, in order, form a tree whose nodes are digests of up to 16 children, and
the roots of all groups form one more tree above them. The tree is persistent: a changed leaf makes a new version
that shares every untouched node and copies only the nodes above the leaf. Nodes are kept in aligned blocks of
two levels. Each block passes one digest upwards and gets back the digests beside its way to the root, so a version starts
within the block of its leaf and goes on through the levels above it without any other block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.llm.batches import slices, with_table
from demandflow.sources.tables import materialize

CHILDREN = 16
BLOCK = CHILDREN**2
DIGEST = 64  # hex digits


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field(value: Column) -> Column:
    """A value as it enters a digest: ``-`` for null, otherwise its number of UTF-8 bytes, a colon and itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def levels(digests: list[str], n: int) -> list[list[str]]:
    """The nodes of one block, level by level up to its top; ``n`` is the number of all nodes on its lowest level."""
    out = [digests]
    while n > 1 and len(out) < 3:
        out.append([_digest("".join(out[-1][k : k + CHILDREN])) for k in range(0, len(out[-1]), CHILDREN)])
        n = -(-n // CHILDREN)
    return out


def beside(block: list[list[str]], at: int) -> str:
    """The digests beside the way from node ``at`` of a block to its top, from left to right on each level."""
    out = []
    for level in block[:-1]:
        first = at - at % CHILDREN
        out += level[first:at] + level[at + 1 : first + CHILDREN]
        at //= CHILDREN
    return "".join(out)


def copied_nodes(leaf: str, siblings: str, places: list[tuple[int, int]]) -> list[str]:
    """The new nodes above a leaf, from its parent to the root; all others are shared with the old version.

    ``places`` holds for each tree on the way the position of the node in its lowest level and that level's size.
    """
    out, read = [], 0
    for at, n in places:
        while n > 1:
            others = siblings[read : read + DIGEST * (min(CHILDREN, n - at + at % CHILDREN) - 1)]
            left = at % CHILDREN * DIGEST
            leaf = _digest(others[:left] + leaf + others[left:])
            out.append(leaf)
            read += len(others)
            at, n = at // CHILDREN, -(-n // CHILDREN)
    return out


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row within its ``tree`` in the given order, and the size ``n`` of the tree.

    Rows are sorted by range, so that no task holds a whole tree; each range then learns how many rows come before it.
    """
    ranges = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = nodes.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    rows = materialize(rows.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("number")))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("here").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = rows.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("here"))
    parts = materialize(parts.select("tree", "range", (F.col("first") - before).alias("shift"), F.sum("here").over(tree).alias("n")))
    return with_table(rows, parts, ["tree", "range"]).withColumn("at", F.col("number") - F.col("shift")).drop("range", "number", "shift")


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 50):
        rows = batch.to_pylist()
        yield pa.RecordBatch.from_arrays([
            pa.array([r["tree"] for r in rows], pa.string()), pa.array([r["block"] for r in rows], pa.int64()),
            pa.array([-(-r["n"] // BLOCK) for r in rows], pa.int64()),
            pa.array([levels([x["digest"] for x in r["nodes"]], r["n"])[-1][0] for r in rows], pa.string())], names=["tree", "at", "n", "digest"])


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 50):
        out = []
        for r in batch.to_pylist():
            block = levels([x["digest"] for x in r["nodes"]], r["n"])
            out += [{"tree": r["tree"], "at": x["at"], "n": r["n"], "name": x.get("name"), "siblings": beside(block, k) + r["above"],
                     "root": r["root"]} for k, x in enumerate(r["nodes"])]
        kinds = [("tree", pa.string()), ("at", pa.int64()), ("n", pa.int64()), ("name", pa.string()), ("siblings", pa.string()), ("root", pa.string())]
        yield pa.RecordBatch.from_pylist(out, pa.schema(kinds))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of consecutive nodes of each tree, with the digests beside the way from the block's top to the root (``above``)."""
    others = [c for c in nodes.columns if c not in ("tree", "n", "at")]
    block = F.floor(F.col("at") / BLOCK).alias("block")
    blocks = materialize(nodes.groupBy("tree", "n", block).agg(F.array_sort(F.collect_list(F.struct("at", *others))).alias("nodes")))
    tops = materialize(blocks.mapInArrow(_tops, "tree string, at long, n long, digest string"))
    if tops.where("n > 1").isEmpty():
        ways = tops.select("tree", "at", F.lit("").alias("siblings"), F.col("digest").alias("root"))
    else:
        ways = _spread(_in_blocks(tops))
    return blocks.join(ways.select("tree", F.col("at").alias("block"), F.col("siblings").alias("above"), "root"), ["tree", "block"])


def _spread(blocks: DataFrame) -> DataFrame:
    return blocks.mapInArrow(_ways, "tree string, at long, n long, name string, siblings string, root string")


def _versions(kind: pa.DataType):
    """The proof of every leaf, and the nodes that its version of the tree does not share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            r = batch.to_pylist()[0]
            block = levels([x["digest"] for x in r["nodes"]], r["n"])
            siblings = [beside(block, k) + r["above"] + r["beside_group"] for k in range(len(r["nodes"]))]
            copies = [copied_nodes(x["changed"] or x["digest"], s, [(x["at"], r["n"]), (r["group_at"], r["groups"])])
                      for x, s in zip(r["nodes"], siblings, strict=True)]
            text = lambda values: pa.array(values, pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.array([x["id"] for x in r["nodes"]], kind), text(block[0]), text([r["root"]] * len(siblings)), text([r["whole"]] * len(siblings)),
                text(siblings), text([x["changed"] for x in r["nodes"]]), pa.array(copies, pa.list_(pa.string()))],
                names=["id", "leaf", "subroot", "root", "siblings", "changed", "copies"])
    return run


def manifest(docs: DataFrame, columns: list[str], changes: dict[str, Column] | None = None, changed: Column | None = None,
             doc_id: str = "doc_id", group: str = "source") -> DataFrame:
    """Digests and proofs of every row of ``docs``, and the new nodes if some rows were changed, each on its own.

    A leaf is the SHA-256 of the ``columns`` (see ``field``), and digests enter digests as lower-case hex text. The leaves
    of a ``group`` ascend by ``doc_id``, nulls first and equal ids by their leaf; groups ascend bytewise, null first. ``changes``
    gives new values of columns for the rows where ``changed`` holds.

    Returns one row per input row: the id, ``leaf``, ``subroot`` (the root of the group), ``root``, ``siblings`` (the other digests
    needed to compute the root, joined), the ``changed`` leaf or null, and ``copies``: the nodes from the leaf's parent
    to the root as computed from the changed leaf, or else from the leaf as it is; there are none if the table has one row.
    """
    leaf = lambda new: F.sha2(F.concat(*[field(new.get(c, F.col(f"`{c}`"))) for c in columns]), 256)
    other = F.when(changed, leaf(changes or {})) if changed is not None else F.lit(None).cast("string")
    leaves = materialize(docs.select(field(F.col(group)).alias("tree"), F.col(group).alias("name"), F.col(doc_id).alias("id"),
                                     leaf({}).alias("digest"), other.alias("changed")))
    blocks = _in_blocks(_numbered(leaves, ["name", "id", "digest"]).drop("name"))

    names = leaves.select("tree", "name").distinct()
    groups = blocks.where("block = 0").select("tree", F.col("root").alias("digest")).join(names, "tree")
    groups = groups.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("name").alias("order"), "digest")
    groups = _spread(_in_blocks(_numbered(groups, ["order"]).drop("order")))
    groups = groups.select(F.col("name").alias("tree"), F.col("at").alias("group_at"), F.col("n").alias("groups"),
                           F.col("siblings").alias("beside_group"), F.col("root").alias("whole"))
    kind = leaves.schema["id"].dataType
    out = with_table(blocks, materialize(groups), ["tree"]).mapInArrow(_versions(_arrow(docs, doc_id)), (
        f"id {kind.simpleString()}, leaf string, subroot string, root string, siblings string, changed string, copies array<string>"))
    return out.withColumnRenamed("id", doc_id)


def _arrow(df: DataFrame, column: str) -> pa.DataType:
    """The Arrow type of a column."""
    return df.select(column).limit(0).toArrow().schema.field(0).type
