"""Exact highest inner products by the threshold algorithm over sorted lists per dimension.

Vectors are kept in blocks. Within a block every dimension is a list sorted by value; a query walks all lists
from their best end, scores each vector it meets, and stops as soon as the best product that an unseen vector
could still reach is below its k-th result. Query blocks meet vector blocks, so no task holds more than one of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.sources.tables import materialize


BLOCK = 16_384
FIRST_DEPTH = 16


def quantised(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 1024) -> DataFrame:
    """``id`` and ``vector`` of floor(scale * x); vectors that are null or hold a null or non-finite value are left out."""
    v = F.col(embedding).cast("array<double>")
    finite = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    return vectors.where(finite).select(F.col(vec_id).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors into rows of at most ``rows``; shorter vectors are filled with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        held: list[np.ndarray] = []

        def packed():
            width = max(map(len, held))
            matrix = np.zeros((len(held), width))
            for row, v in zip(matrix, held, strict=True):
                row[: len(v)] = v
            return pa.RecordBatch.from_pydict({"ids": [np.array(ids, np.int64).tobytes()], "width": pa.array([width], pa.int32()), "matrix": [matrix.tobytes()]})

        for batch in batches:
            lists = batch.column(1)
            values, borders = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            for i, a, b in zip(batch.column(0).to_pylist(), borders, borders[1:], strict=False):
                ids.append(i)
                held.append(values[a:b])
                if len(ids) == rows:
                    yield packed()
                    ids, held = [], []
        if ids:
            yield packed()
    return vectors.mapInArrow(pack, "ids binary, width int, matrix binary")


def best_in_block(matrix: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the ``k`` best rows other than ``own``, ties to the smaller id.

    ``order`` sorts every column of ``matrix`` ascending.
    """
    n = len(ids)
    used = np.flatnonzero(query)
    columns = np.where(query[used] > 0, -1, 1)
    seen = np.zeros(n, bool)
    best, scores, depth, begin = np.empty(0, np.int64), np.empty(0), FIRST_DEPTH, 0
    while begin < n:
        end = min(depth, n) if len(used) else n
        steps = np.arange(begin, end)
        met = order[np.where(columns > 0, steps[:, None], n - 1 - steps[:, None]), used] if len(used) else np.arange(n)
        fresh = np.zeros(n, bool)
        fresh[met.ravel()] = True
        fresh = np.flatnonzero(fresh & ~seen)
        seen[fresh] = True
        fresh = fresh[ids[fresh] != own]
        best, scores = np.append(best, fresh), np.append(scores, matrix[fresh] @ query)
        if len(best) > k:
            kth = np.partition(scores, len(scores) - k)[len(scores) - k]
            best, scores = best[scores >= kth], scores[scores >= kth]
            # No unseen row is better than the last row met in every list at once.
            if kth > np.dot(query[used], matrix[met.reshape(-1, max(len(used), 1))[-1], used]):
                break
        begin, depth = end, depth * 4
    top = np.lexsort((ids[best], -scores))[:k]
    return ids[best[top]], scores[top]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if last is None or last[0] != r["matrix"]:
                    matrix = np.frombuffer(r["matrix"]).reshape(-1, r["width"])
                    last = r["matrix"], matrix, np.argsort(matrix, axis=0, kind="stable"), np.frombuffer(r["ids"], np.int64)
                _, matrix, order, ids = last
                queries = np.frombuffer(r["q_matrix"]).reshape(-1, r["q_width"])
                out = []
                for own, q in zip(np.frombuffer(r["q_ids"], np.int64), queries, strict=True):
                    query = np.zeros(matrix.shape[1])
                    width = min(len(q), len(query))
                    query[:width] = q[:width]
                    found, scores = best_in_block(matrix, ids, order, query, own, k)
                    out.append((np.full(len(found), own), found, scores))
                columns = [np.concatenate(c) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int64))],
                                                 names=["query_id", "vec_id", "score"])
    return run


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, queries_a_block: int = 2000) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, apart from the query's own id.

    Both tables hold ``id`` and ``vector`` of whole numbers; products are exact as long as they stay below 2**53. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by the smaller id. Vectors of different
    length are compared over their common part. Repeated rows count once. With fewer than ``k`` others, all are returned.
    """
    asked = materialize(queries)
    parts = asked.count() // queries_a_block + 1
    asked = _blocks(asked.repartition(parts, "id"), queries_a_block).select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "width", "matrix")])
    single = vectors.dropDuplicates(["id", "vector"])  # repeated rows would take the places of others in a block's best
    pairs = _blocks(single, BLOCK).crossJoin(asked)  # every block of the stated queries meets every block of vectors
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
