"""Model inputs: calendar and cyclic encodings, positional encodings, scaling, lags and training windows.

All statistics of a series come from its history rows only (train and
validation), so nothing leaks from the scored weeks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions.draws import int_between, keyed_uniform

# (component, period, number of frequencies) of the cyclic calendar encoding, in output order.
CYCLIC_COMPONENTS = [("year", 10, 4), ("month", 12, 4), ("day", 31, 6), ("weekday", 7, 4)]
SUB_DAY_COMPONENTS = [("minute", 60, 4), ("hour", 24, 6)]


def cyclic_encoding(values: dict[str, Column], components=None) -> Column:
    """For each component ``(name, P, J)``: ``sin(pi / P * 2^j * (v - 1))`` for ``j < J``, then the cosines."""
    parts = []
    for name, period, n_freq in components or CYCLIC_COMPONENTS:
        v = values[name]
        args = [F.lit(math.pi / period * 2 ** j) * (v - 1) for j in range(n_freq)]
        parts += [F.sin(a) for a in args] + [F.cos(a) for a in args]
    return F.array(*parts)


def cyclic_time_features(panel: DataFrame, keys: list[str] | None = None, horizon_years: int = 10,
                         sub_day: bool = False) -> DataFrame:
    """Adds ``enc``: 36 sine and cosine values of year distance, month, day of month and weekday.

    The year value is ``clamp(Y - year(ds), 0, 10)`` with ``Y`` the year of the
    series' latest date. With ``sub_day`` minute (60, 4) and hour (24, 6)
    come first, giving 56 values.
    """
    keys = keys or ["unique_id"]
    last_year = F.year(F.max("ds").over(Window.partitionBy(*keys)))
    year_v = F.least(F.lit(horizon_years), F.greatest(F.lit(0), last_year - F.year("ds")))
    vals = {"year": year_v, "month": F.month("ds"), "day": F.dayofmonth("ds"), "weekday": F.weekday("ds") + 1,
            "minute": F.minute("ds"), "hour": F.hour("ds")}
    comps = (SUB_DAY_COMPONENTS + CYCLIC_COMPONENTS) if sub_day else CYCLIC_COMPONENTS
    return panel.withColumn("enc", cyclic_encoding(vals, comps))


def position_features(panel: DataFrame, dim: int = 36, base: float = 10000.0, keys: list[str] | None = None,
                      order: str = "ds") -> DataFrame:
    """Adds ``pos`` (0-based row position) and ``enc``: sin and cos of ``pos * base^(-2k/dim)``, interleaved."""
    keys = keys or ["unique_id"]
    pos = (F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1).cast("int")
    out = panel.withColumn("pos", pos)
    freqs = [base ** (-2.0 * k / dim) for k in range(dim // 2)]
    enc = []
    for f in freqs:
        enc += [F.sin(F.col("pos") * f), F.cos(F.col("pos") * f)]
    return out.withColumn("enc", F.array(*enc))


def minmax_stats(history: DataFrame, eps: float = 1e-3, keys: list[str] | None = None) -> DataFrame:
    """Per series ``lo = min - eps`` and ``hi = max + eps`` of its history rows."""
    keys = keys or ["unique_id"]
    return history.groupBy(*keys).agg((F.min("y") - eps).alias("lo"), (F.max("y") + eps).alias("hi"))


def apply_scale(df: DataFrame, stats: DataFrame, keys: list[str] | None = None, value: str = "y",
                out: str = "y_scaled", method: str = "min_max") -> DataFrame:
    """Scale ``value`` with per-series statistics: min-max (``lo``/``hi``), robust (``center``/``scale``) or identity."""
    keys = keys or ["unique_id"]
    if method == "identity":
        return df.withColumn(out, F.col(value))
    j = df.join(stats, keys)
    if method == "min_max":
        return j.withColumn(out, (F.col(value) - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return j.withColumn(out, (F.col(value) - F.col("center")) / F.col("scale"))


def inverse_scale(df: DataFrame, value: str = "y_scaled", out: str = "y_back", method: str = "min_max") -> DataFrame:
    """Map scaled values back to original units with the statistics already joined on the rows."""
    if method == "identity":
        return df.withColumn(out, F.col(value))
    if method == "min_max":
        return df.withColumn(out, F.col(value) * (F.col("hi") - F.col("lo")) + F.col("lo"))
    return df.withColumn(out, F.col(value) * F.col("scale") + F.col("center"))


def perturb_constant(history: DataFrame, seed: int = 0, keys: list[str] | None = None) -> DataFrame:
    """Add ``0.1 + 0.9 u`` (keyed by series) to the first point of each constant series."""
    keys = keys or ["unique_id"]
    w = Window.partitionBy(*keys)
    first = F.row_number().over(w.orderBy("ds")) == 1
    constant = F.min("y").over(w) == F.max("y").over(w)
    u = keyed_uniform(seed, "perturb", *[F.col(k) for k in keys])
    return history.withColumn("y", F.when(constant & first, F.col("y") + 0.1 + 0.9 * u).otherwise(F.col("y")))


def lag_features(panel: DataFrame, kernel: int = 5, dilations: tuple[int, ...] = (1, 2, 4, 8),
                 keys: list[str] | None = None, order: str = "ds") -> DataFrame:
    """Adds ``lags``: ``y[t - m*d]`` for each dilation ``d`` and ``m < kernel``, 0.0 before the series starts."""
    keys = keys or ["unique_id"]
    w = Window.partitionBy(*keys).orderBy(order)
    vals = []
    for d in dilations:
        for m in range(kernel):
            vals.append(F.col("y") if m == 0 else F.lag("y", m * d, 0.0).over(w))
    return panel.withColumn("lags", F.array(*[v.cast("double") for v in vals]))


def series_arrays(panel: DataFrame, keys: list[str] | None = None, order: str = "ds", value: str = "y") -> DataFrame:
    """Each series as one row with its values (and dates) in time order: ``vals``, ``dss``, ``n``.

    Series lengths are bounded by the number of time steps, not by data size.
    """
    keys = keys or ["unique_id"]
    srt = F.array_sort(F.collect_list(F.struct(F.col(order).alias("t"), F.col(value).alias("v"))))
    return panel.groupBy(*keys).agg(srt.alias("__s")).select(
        *keys, F.transform("__s", lambda s: s["v"]).alias("vals"), F.transform("__s", lambda s: s["t"]).alias("dss"),
        F.size("__s").alias("n"))


def training_examples(panel: DataFrame, context: int = 32, horizon: int = 4, keys: list[str] | None = None) -> DataFrame:
    """One example per series and task: up to ``context`` history values, then ``horizon`` targets.

    Task 0 targets are the values; task 1 target ``k`` is the mean of targets 1..k.
    Series with at most ``horizon`` rows give none.
    """
    keys = keys or ["unique_id"]
    a = series_arrays(panel, keys).filter(F.col("n") > horizon)
    tgt = F.slice("vals", -horizon, horizon)
    start = F.greatest(F.col("n") - horizon - context, F.lit(0)) + 1
    hist = F.slice("vals", start, F.col("n") - horizon - start + 1)
    running = running_means(tgt)
    base = a.select(*keys, hist.alias("history"), tgt.alias("__t0"), running.alias("__t1"))
    t0 = base.select(*keys, F.lit(0).alias("task"), "history", F.col("__t0").alias("target"))
    t1 = base.select(*keys, F.lit(1).alias("task"), "history", F.col("__t1").alias("target"))
    return t0.unionByName(t1)


def window_lengths(n: Column, keys: list[Column], context=(30, 323), horizon=(10, 60), seed: int = 0) -> tuple[Column, Column]:
    """Context and horizon length drawn for a series of ``n`` values, capped so that together they fit.

    The horizon leaves room for the shortest context, or is the shortest one where a series cannot hold both.
    """
    h = F.least(int_between(keyed_uniform(seed, "horizon", *keys), horizon[0], horizon[1]), F.greatest(n - context[0], F.lit(horizon[0])))
    return F.least(int_between(keyed_uniform(seed, "context", *keys), context[0], context[1]), n - h).cast("int"), h.cast("int")


def running_means(values: Column) -> Column:
    """Each value replaced by the mean of all values up to it."""
    return F.transform(values, lambda _, i: F.aggregate(F.slice(values, 1, i + 1), F.lit(0.0), lambda s, v: s + v) / (i + 1))


def sample_windows(panel: DataFrame, context=(30, 323), horizon=(10, 60), mode: str = "slice", seed: int = 0,
                   keys: list[str] | None = None) -> DataFrame:
    """One random training window per series; draws are keyed by series and seed.

    ``window_lengths`` draws ``horizon_len`` and ``context_len``; series
    shorter than ``horizon[0] + 1`` rows give none. ``kept_steps``: all steps
    (``mode="all"``), one random step (``"one"``) or a random non-empty run of
    consecutive steps (``"slice"``).
    """
    keys = keys or ["unique_id"]
    kc = [F.col(k) for k in keys]
    a = series_arrays(panel, keys).filter(F.col("n") >= horizon[0] + 1)
    c, h = window_lengths(F.col("n"), kc, context, horizon, seed)
    a = a.withColumns({"horizon_len": h, "context_len": c})
    first_t = F.col("n") - F.col("horizon_len") + 1
    a = a.withColumns({
        "target": F.slice("vals", first_t, F.col("horizon_len")),
        "history": F.slice("vals", first_t - F.col("context_len"), F.col("context_len")),
    })
    hl = F.col("horizon_len")
    if mode == "all":
        kept = F.sequence(F.lit(1), hl)
    elif mode == "one":
        s = (F.floor(keyed_uniform(seed, "step", *kc) * hl) + 1).cast("int")
        kept = F.array(s)
    else:
        s = (F.floor(keyed_uniform(seed, "slice_start", *kc) * hl) + 1).cast("int")
        e = s + F.floor(keyed_uniform(seed, "slice_end", *kc) * (hl - s + 1)).cast("int")
        kept = F.sequence(s, e)
    return a.select(*keys, "context_len", "horizon_len", "history", "target", kept.alias("kept_steps"))


def mix_sources(a: DataFrame, b: DataFrame, size: int = 64, fraction: float = 0.7, batches: int = 4,
                seed: int = 0, curriculum: bool = False) -> DataFrame:
    """Training batches taking ``int(size * fraction)`` series keys from ``a`` and the rest from ``b``.

    ``a`` and ``b`` hold one ``series_key`` per row. Each batch draws its share of each source by smallest keyed hash, all
    batches in one pass: every task keeps at most the share of each batch before anything is moved. The drawn series
    take random slots. A curriculum ramps the fraction linearly from 0.2. If a source has too few series, the batch
    takes all of them.
    """
    fractions = [fraction if not curriculum or batches == 1 else 0.2 + (fraction - 0.2) * k / (batches - 1) for k in range(batches)]
    drawn = []
    for source, df, shares in (("a", a, [int(size * f) for f in fractions]), ("b", b, [size - int(size * f) for f in fractions])):
        every = df.select("series_key", F.explode(F.sequence(F.lit(1), F.lit(batches))).alias("batch"))
        draw = keyed_uniform(seed, "mix", F.col("batch"), F.lit(source), F.col("series_key"))
        place = F.row_number().over(Window.partitionBy("batch").orderBy(draw, "series_key"))
        share = F.element_at(F.array(*map(F.lit, shares)), F.col("batch"))
        first = every.withColumn("place", place).where(F.col("place") <= max(shares)).where(F.col("place") <= share)
        drawn.append(first.select("batch", F.lit(source).alias("source"), "series_key"))
    slot_order = keyed_uniform(seed, "slot", F.col("batch"), F.col("source"), F.col("series_key"))
    slot = F.row_number().over(Window.partitionBy("batch").orderBy(slot_order, "source", "series_key"))
    return drawn[0].unionByName(drawn[1]).withColumn("slot", slot.cast("int")).select("batch", "slot", "source", "series_key")
