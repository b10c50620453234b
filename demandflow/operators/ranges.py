"""Ranges around demand forecasts, learned from the errors of past forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sums of the same weeks in another order may differ by this much, in m3.
ROUNDING = 1e-8


def demand_ranges(weekly: DataFrame, months: int = 6, weeks: int = 4, coverage: float = 0.9, min_errors: int = 20) -> DataFrame:
    """The range of each series' demand in each of the next ``months`` months, and how often such ranges held.

    ``weekly`` is a panel ``(unique_id, ds, y)`` without gaps. A month is a run of ``weeks`` weeks, and the forecast for
    every coming month is the demand of the last one. So the demand of a month, once it is over, is itself the forecast made
    on that day, and the error of a forecast for month ``m`` is the change of that one column over ``m`` months. The
    range made in a week spans the middle ``coverage`` of all errors known by then, at least ``min_errors``.

    Returned are the ranges made in each series' last week: ``unique_id, month_idx, point, lower, upper, n_errors``, with
    ``n_checked``, the past ranges whose month is over, and ``hit_share``, the share of these that held. A series without
    enough errors for a month has no row for it. No window holds more rows than the panel has weeks.
    """
    by_week = Window.partitionBy("unique_id").orderBy("ds")
    last_month = F.sum("y").over(by_week.rowsBetween(1 - weeks, 0))
    points = weekly.select("unique_id", "ds", last_month.alias("point"), F.row_number().over(by_week).alias("week")).where(F.col("week") >= weeks)
    steps = range(1, months + 1)
    past = F.array(*(F.lag("point", weeks * m).over(by_week) for m in steps))
    known = points.withColumn("pasts", past).select("unique_id", "ds", "point", F.posexplode("pasts").alias("pos", "past"))

    series = Window.partitionBy("unique_id", "pos").orderBy("ds")
    error = F.col("point") - F.col("past")
    tail = (1 - coverage) / 2
    made = known.withColumns({
        "n_errors": F.count("past").over(series),
        "span": F.percentile(error, F.array(F.lit(tail), F.lit(1 - tail))).over(series)})
    enough = F.col("n_errors") >= min_errors
    made = made.withColumns({
        "lower": F.when(enough, F.greatest(F.col("point") + F.col("span")[0], F.lit(0.0))),
        "upper": F.when(enough, F.greatest(F.col("point") + F.col("span")[1], F.lit(0.0)))})

    def held(m: int):
        low, high = (F.lag(c, weeks * m).over(series) for c in ("lower", "upper"))
        return F.when(F.col("pos") == m - 1, F.col("point").between(low - ROUNDING, high + ROUNDING))

    checked = made.withColumn("held", F.coalesce(*(held(m) for m in steps)))
    return checked.groupBy("unique_id", (F.col("pos") + 1).alias("month_idx")).agg(
        *(F.max_by(c, "ds").alias(c) for c in ("point", "lower", "upper", "n_errors")),
        F.count("held").alias("n_checked"), F.avg(F.col("held").cast("double")).alias("hit_share"),
    ).where("lower is not null")
