"""Packed benchmark series ``(series_id, dataset, item_id, start, freq, target[])``.

A packed row holds a whole series, so windows over the end of a series
(tails, holdout targets, history windows, seasonal cycles and per-series
errors) are array expressions evaluated row by row inside whole-stage codegen:
no shuffle and no per-series Python. Only the final per-dataset summaries
aggregate across rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.functions.time import add_freq_steps

# Seasonal period per frequency code, used by seasonal naive forecasts and MASE.
SEASON_BY_FREQ = {"h": 24, "D": 7, "W": 1, "M": 12, "Q": 4}


def season_of(freq: Column) -> Column:
    """Seasonal period for a frequency code (null for unknown codes)."""
    m = F.create_map(*[x for kv in SEASON_BY_FREQ.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.element_at(m, freq)


def distinct_series(packs: DataFrame) -> DataFrame:
    """One row per ``series_id``: rows with the same id are copies, so deduplicating by id is enough."""
    return packs.dropDuplicates(["series_id"])


def time_at(start: Column, freq: Column, steps: Column) -> Column:
    """``start + steps * freq`` (h hour, D day, W seven days, M month, Q three months), time of day kept."""
    return add_freq_steps(start, freq, steps)


def unpack_series(packs: DataFrame, first_pos: Column | None = None, values: Column | None = None) -> DataFrame:
    """Long rows ``(series_id, dataset, item_id, pos, ds, y)``, one per array element.

    ``values`` (default ``target``) may be a slice of the array starting at
    0-based position ``first_pos``; null elements stay null.
    """
    vals = values if values is not None else F.col("target")
    offset = first_pos if first_pos is not None else F.lit(0)
    ex = packs.select(
        "series_id", "dataset", "item_id", "start", "freq", offset.alias("__off"),
        F.posexplode(vals).alias("__i", "y"),
    )
    pos = (F.col("__off") + F.col("__i")).cast("int")
    return ex.select("series_id", "dataset", "item_id", pos.alias("pos"),
                     time_at(F.col("start"), F.col("freq"), pos).alias("ds"), "y")


def tail_values(packs: DataFrame, n: int, pad: bool = False, pad_to: int | None = None) -> DataFrame:
    """The last ``n`` positions of every series (a shorter series whole), nulls counted as positions.

    With ``pad`` a shorter series is left-filled with zeros at negative
    positions (null timestamps) up to ``min(pad_to, n)`` values, where
    ``pad_to`` defaults to the longest series length.
    """
    size = F.size("target")
    first = F.greatest(size - n, F.lit(0))
    out = unpack_series(packs, first, F.slice("target", first + 1, F.least(size, F.lit(n))))
    if not pad:
        return out
    longest = packs.agg(F.max(F.size("target")).alias("__longest")) if pad_to is None else \
        packs.sparkSession.range(1).select(F.lit(pad_to).alias("__longest"))
    want = F.least(F.col("__longest"), F.lit(n))
    fill = packs.crossJoin(F.broadcast(longest)).select(
        "series_id", "dataset", "item_id",
        F.explode(F.when(want > size, F.sequence(F.lit(1), want - size))).alias("__k"))
    pads = fill.select("series_id", "dataset", "item_id", (-F.col("__k")).cast("int").alias("pos"),
                       F.lit(None).cast("timestamp_ntz").alias("ds"), F.lit(0.0).alias("y"))
    return out.unionByName(pads)


def holdout_windows(packs: DataFrame, horizon: int = 24, context: int = 512, eval_steps: int | None = None,
                    require_full: bool = False) -> DataFrame:
    """Targets (last ``horizon`` values) and up to ``context`` history values before them.

    ``step`` = 1-based position minus ``n - horizon``: 1..horizon on targets, 0 for
    the last history value, negative before. ``scored`` marks targets with
    ``step <= eval_steps``. Series with ``n <= horizon`` give no rows, nor, with
    ``require_full``, those with less than the whole context.
    """
    eval_steps = horizon if eval_steps is None else eval_steps
    size = F.size("target")
    first = F.greatest(size - horizon - context, F.lit(0))
    p = packs.filter(size >= horizon + context if require_full else size > horizon).withColumns({"__n": size, "__first": first})
    ex = p.select("series_id", "dataset", "start", "freq", "__n", "__first",
                  F.posexplode(F.slice("target", F.col("__first") + 1, F.col("__n") - F.col("__first")))
                  .alias("__i", "y"))
    pos = F.col("__first") + F.col("__i")
    step = (pos + 1 - (F.col("__n") - horizon)).cast("int")
    return ex.select(
        "series_id", "dataset", time_at(F.col("start"), F.col("freq"), pos).alias("ds"), "y",
        F.when(step >= 1, "target").otherwise("history").alias("role"),
        step.alias("step"),
        ((step >= 1) & (step <= eval_steps)).alias("scored"),
    )


def window_arrays(packs: DataFrame, horizon: Column | int, context: Column | int) -> DataFrame:
    """Adds ``hist`` (up to ``context`` values before the targets) and ``tgt`` (last ``horizon`` values)."""
    h = horizon if isinstance(horizon, Column) else F.lit(horizon)
    c = context if isinstance(context, Column) else F.lit(context)
    size = F.size("target")
    start = F.greatest(size - h - c, F.lit(0))
    return packs.withColumns({
        "hist": F.slice("target", start + 1, size - h - start),
        "tgt": F.slice("target", size - h + 1, h),
    })


def seasonal_naive_arrays(hist: Column, horizon: Column, season: Column) -> Column:
    """Seasonal naive forecast of ``horizon`` steps from a history array, skipping null values, clipped at 0.

    With fewer than ``season`` non-null values every step repeats the last one;
    with none the result is null.
    """
    vals = F.filter(hist, lambda x: x.isNotNull())
    m = F.size(vals)
    cycle = F.slice(vals, F.greatest(m - season + 1, F.lit(1)), season)
    k = F.sequence(F.lit(1), horizon)

    def pick(step: Column) -> Column:
        v = F.when(m >= season, F.element_at(cycle, (F.pmod(step - 1, season) + 1).cast("int"))) \
             .otherwise(F.element_at(vals, -1))
        return F.greatest(v, F.lit(0.0))

    return F.when(m > 0, F.transform(k, pick))


def naive_scale_array(hist: Column, season: Column) -> Column:
    """Mean ``|x[t] - x[t - s]|`` within a history array (null when it has at most ``s`` values)."""
    m = F.size(hist)
    diffs = F.transform(F.sequence(season + 1, F.greatest(m, season + 1)),
                        lambda i: F.abs(F.element_at(hist, i) - F.element_at(hist, i - season)))
    total = F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)
    return F.when(m > season, total / (m - season))


def array_errors(actual: Column, forecast: Column) -> dict[str, Column]:
    """MAE, RMSE and sMAPE (``mean |y - p| / (|y| + |p|)``, 0/0 = 0) of two equal-length arrays."""
    pairs = F.arrays_zip(actual.alias("y"), forecast.alias("p"))
    n = F.size(pairs)
    s_abs = F.aggregate(pairs, F.lit(0.0), lambda acc, e: acc + F.abs(e["y"] - e["p"]))
    s_sq = F.aggregate(pairs, F.lit(0.0), lambda acc, e: acc + F.pow(e["y"] - e["p"], 2))

    def sm(e):
        den = F.abs(e["y"]) + F.abs(e["p"])
        return F.when(den == 0, F.lit(0.0)).otherwise(F.abs(e["y"] - e["p"]) / den)

    s_sm = F.aggregate(pairs, F.lit(0.0), lambda acc, e: acc + sm(e))
    return {"mae": s_abs / n, "rmse": F.sqrt(s_sq / n), "smape": s_sm / n}


def clamp(c: Column, limit: float | None) -> Column:
    """Symmetric clamp to ``[-limit, limit]`` (no-op without a limit)."""
    return c if limit is None else F.least(F.lit(float(limit)), F.greatest(F.lit(-float(limit)), c))


def robust_stats(hist: Column, eps: float = 1e-3) -> dict[str, Column]:
    """Lower-middle median and ``q3 - q1 + eps`` (interpolated quartiles) over non-null history values."""
    vals = F.array_sort(F.filter(hist, lambda x: x.isNotNull()))
    m = F.size(vals)

    def quantile(q: float) -> Column:
        pos = F.lit(q) * (m - 1)
        lo = F.floor(pos).cast("int")
        frac = pos - lo
        a = F.element_at(vals, lo + 1)
        b = F.element_at(vals, F.least(lo + 2, m))
        return a + frac * (b - a)

    median = F.element_at(vals, (F.floor((m - 1) / 2) + 1).cast("int"))
    # Without a non-null value there is no statistic (and no valid array index).
    return {"n_valid": m, "center": F.when(m > 0, median), "scale": F.when(m > 0, quantile(0.75) - quantile(0.25) + eps)}
