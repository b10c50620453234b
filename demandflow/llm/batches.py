"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Remembered(dict):
    """A lookup table that computes missing entries and forgets everything once it holds ``limit`` of them.

    Keys longer than ``longest`` are computed but not kept, so memory stays bounded.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self._compute, self._limit, self._longest = compute, limit, longest

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self._longest:
            if len(self) >= self._limit:
                self.clear()
            self[key] = value
        return value


def text_bytes(column: str = "text"):
    """The UTF-8 bytes of a text column; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def bytes_of(column: pa.Array) -> list[bytes]:
    """The values of an Arrow column as UTF-8 bytes; null counts as the empty text."""
    binary = column if pa.types.is_binary(column.type) else column.cast(pa.string()).cast(pa.binary())
    return [value or b"" for value in binary.to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results are handed back in small pieces."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def planes(values: np.ndarray, width: int | None = None) -> bytes:
    """Little-endian numbers stored byte plane by byte plane, which lets shuffle compression remove equal high bytes."""
    size = values.dtype.itemsize
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, size)[:, : width or size].T).tobytes()


def from_planes(data: bytes, dtype: str, width: int | None = None) -> np.ndarray:
    """The numbers that ``planes`` stored."""
    size = np.dtype(dtype).itemsize
    width = width or size
    out = np.zeros((len(data) // width, size), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view(dtype).reshape(-1)


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, list[dict]]]:
    """Consecutive rows of equal ``key`` from batches sorted by it; one key's rows are held at a time."""
    current, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row[key] != current and rows:
                yield current, rows
                rows = []
            current = row[key]
            rows.append(row)
    if rows:
        yield current, rows


def with_table(df: DataFrame, table: DataFrame, keys: list[str], how: str = "inner", rows: int = 200_000) -> DataFrame:
    """Join a written ``table``: sent to every task if it has at most ``rows`` rows, otherwise by a shuffle."""
    return df.join(F.broadcast(table) if table.count() <= rows else table, keys, how)
