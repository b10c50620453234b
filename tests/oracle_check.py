"""Helpers comparing Spark query output with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

ALL_TABLES = ["purchases", "order_lines", "shoppers", "merchants", "products", "category_names", "geo_points",
              "payments", "reviews", "series_packs", "model_scores"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in ALL_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "%.6g" % v)
    if isinstance(v, (list, tuple)):
        return (2, tuple(_key(x) for x in v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    return (4, repr(v))


def _close(a, b, rel: float, absolute: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absolute)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, absolute) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9, absolute: float = 1e-9,
            key_width: int | None = None) -> str | None:
    """``None`` when both row bags match; otherwise a short description of the first difference.

    Rows are sorted by their first ``key_width`` columns (all by default) before
    an element-wise comparison with a float tolerance.
    """
    if len(spark_rows) != len(sql_rows):
        return f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    k = key_width
    a = sorted(spark_rows, key=lambda r: tuple(_key(v) for v in (r[:k] if k else r)))
    b = sorted(sql_rows, key=lambda r: tuple(_key(v) for v in (r[:k] if k else r)))
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel, absolute) for p, q in zip(x, y)):
            return f"first differing rows: spark {x} vs sql {y}"
    return None


def duck(root: str, sql: str, tables: list[str]) -> list[tuple]:
    """Run DuckDB ``sql`` with each table registered as a view over its Parquet file."""
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t)}.parquet'")
    return con.sql(sql).fetchall()


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple], digits: int = 9) -> bool:
    """Order-insensitive equality with floats rounded to ``digits`` decimals."""
    def norm(rows):
        out = []
        for r in rows:
            out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
        return sorted(out, key=repr)
    return norm(a) == norm(b)
