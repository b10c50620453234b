"""Exact quantiles of a large column without gathering it into one task.

The distinct values are counted, spread over the tasks by value range and given the number of values up to and
including each. An order statistic is then the one row whose counts enclose its rank, and all wanted ranks are
read in one pass. Ties cost nothing, since equal values are one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.sources.tables import materialize


def counted_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values ``v`` of ``col`` (nulls left out), their count ``n`` and the number of values ``upto`` each."""
    values = df.select(F.col(col).cast("double").alias("v")).where("v is not null").groupBy("v").agg(F.count("*").alias("n"))
    spread = materialize(values.repartitionByRange("v").withColumn("part", F.spark_partition_id()))
    sizes = spread.groupBy("part").agg(F.sum("n").alias("size"))  # one row per task
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    running = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    return spread.join(F.broadcast(before), "part").select("v", "n", (F.col("before") + running).alias("upto"))


def order_statistics(counted: DataFrame, ranks: list[int]) -> dict[int, float]:
    """Values at 0-based ``ranks`` in ascending order, from ``counted_values``."""
    ranks = sorted(set(ranks))
    at = [F.max(F.when((F.col("upto") > r) & (F.col("upto") - F.col("n") <= r), F.col("v"))) for r in ranks]
    return dict(zip(ranks, counted.agg(*at).first(), strict=True))


def _interpolated(counted: DataFrame, positions: list[float]) -> list[float]:
    found = order_statistics(counted, [r for h in positions for r in (math.floor(h), math.ceil(h))])
    return [found[math.floor(h)] + (h - math.floor(h)) * (found[math.ceil(h)] - found[math.floor(h)]) for h in positions]


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> dict[float, float | None]:
    """Linearly interpolated quantiles (the usual ``(n - 1) q`` rule) of ``col``; ``None`` when empty."""
    counted = materialize(counted_values(df, col))
    n = counted.agg(F.max("upto")).first()[0]
    return dict(zip(probs, _interpolated(counted, [q * (n - 1) for q in probs]) if n else [None] * len(probs), strict=True))


def trimmed_median(df: DataFrame, col: str, lo_q: float = 0.05, hi_q: float = 0.95) -> tuple[float | None, int]:
    """Median of the values within the inclusive ``[lo_q, hi_q]`` quantiles, and how many there are."""
    counted = materialize(counted_values(df, col))
    n = counted.agg(F.max("upto")).first()[0]
    if not n:
        return None, 0
    lo, hi = _interpolated(counted, [lo_q * (n - 1), hi_q * (n - 1)])
    kept = counted.where(F.col("v").between(lo, hi)).agg(F.min(F.col("upto") - F.col("n")), F.max("upto")).first()
    if kept[0] is None:
        return None, 0
    first, size = kept[0], kept[1] - kept[0]
    return _interpolated(counted, [first + (size - 1) / 2])[0], size
