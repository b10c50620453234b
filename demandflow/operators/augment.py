"""Panel augmentation: stress-test or training variants of real series.

Every parameter that varies per series is a keyed draw (seed, purpose, series
key), so a rerun or a different partitioning gives identical rows. Row
positions come from one window per series; series-level draws are columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions.draws import int_between, keyed_hash_int, keyed_normal, keyed_uniform, uniform_between
from demandflow.operators.ordering import global_row_number


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys)


def add_trend(panel: DataFrame, linear: float = 0.002, exp: float = 1.001, offset: float = 0.0,
              mode: str = "multiply", keys: list[str] | None = None) -> DataFrame:
    """``factor = (1 + linear * s) * exp^s`` with ``s = days - offset * last_day`` from each series' first date.

    ``mode="multiply"`` gives ``y * factor``; ``"add"`` gives ``y + factor``.
    """
    keys = keys or ["unique_id"]
    days = F.datediff("ds", F.min("ds").over(_w(keys)))
    last_day = F.datediff(F.max("ds").over(_w(keys)), F.min("ds").over(_w(keys)))
    s = days - offset * last_day
    factor = (1 + linear * s) * F.pow(F.lit(exp), s)
    out = panel.withColumn("__f", factor)
    y_aug = F.col("y") * F.col("__f") if mode == "multiply" else F.col("y") + F.col("__f")
    return out.withColumn("y_aug", y_aug).drop("__f")


def weibull_factor(u: Column, k: float) -> Column:
    """Weibull draw with shape ``k`` and median 1 by the inverse CDF: ``(-ln u / ln 2)^(1/k)``."""
    return F.pow(-F.log(u) / math.log(2.0), 1.0 / k)


def add_noise(panel: DataFrame, k: float = 2.0, scale: float | Column = 0.1, seed: int = 0,
              keys: list[str] | None = None) -> DataFrame:
    """``y_aug = y * (1 + scale * (w - 1))``, ``w`` Weibull with median 1 keyed by series and date."""
    keys = keys or ["unique_id"]
    u = keyed_uniform(seed, "noise", *[F.col(c) for c in keys], F.date_format("ds", "yyyy-MM-dd"))
    sc = scale if isinstance(scale, Column) else F.lit(float(scale))
    return panel.withColumn("y_aug", F.col("y") * (1 + sc * (weibull_factor(u, k) - 1)))


def drawn_noise_scale(seed: int, *keys: Column) -> Column:
    """Noise level mixture: 60% U(0, 0.1), 30% U(0.2, 0.5), 10% U(0.7, 0.9), keyed by series."""
    pick = keyed_uniform(seed, "noise_band", *keys)
    u = keyed_uniform(seed, "noise_level", *keys)
    return (F.when(pick < 0.6, uniform_between(u, 0.0, 0.1))
            .when(pick < 0.9, uniform_between(u, 0.2, 0.5))
            .otherwise(uniform_between(u, 0.7, 0.9)))


# (component, period, harmonics) of seasonal factors; weekday is zero-based.
SEASONAL_COMPONENTS = [("month", 12.0, 6), ("day", 30.5, 10), ("weekday", 7.0, 4)]
SUB_DAY_SEASONAL = [("minute", 60.0, 10), ("hour", 24.0, 10)]


def add_seasonality(panel: DataFrame, amplitudes: dict[str, float] | None = None, harmonic_rate: float = 1.0,
                    period_factor: float = 1.0, seed: int = 0, keys: list[str] | None = None,
                    unit_deviation: bool = False, components=None) -> DataFrame:
    """Multiply by ``prod_c (1 + amp_c * sum_h (a_h sin + b_h cos)(2 pi h v / P_c))``.

    Coefficients are normal with deviation ``1/h`` (or 1 with
    ``unit_deviation``), scaled to unit norm per component and series, and keyed
    by series. Harmonics are multiplied by ``harmonic_rate`` and rounded up;
    periods by ``period_factor``. Adds ``factor`` and ``y_aug``.
    """
    keys = keys or ["unique_id"]
    amplitudes = amplitudes or {"month": 0.3, "day": 0.1, "weekday": 0.2}
    values = {"month": F.month("ds"), "day": F.dayofmonth("ds"), "weekday": F.weekday("ds"),
              "hour": F.hour("ds"), "minute": F.minute("ds")}
    used = [(name, period * period_factor, math.ceil(harmonics * harmonic_rate))
            for name, period, harmonics in components or SEASONAL_COMPONENTS if amplitudes.get(name, 0.0) != 0.0]

    def draws(name: str, n: int) -> Column:
        return F.array(*(keyed_normal(seed, f"season:{name}:{side}{h}", *(F.col(c) for c in keys)) * (1.0 if unit_deviation else 1.0 / h)
                         for side in "ab" for h in range(1, n + 1)))

    # Drawn once per series, not on each of its rows.
    drawn = panel.select(*keys).distinct().withColumns({f"__{name}": draws(name, n) for name, _, n in used})
    factor = F.lit(1.0)
    for name, period, n in used:
        c, v = F.col(f"__{name}"), values[name]
        norm = F.sqrt(F.aggregate(c, F.lit(0.0), lambda s, x: s + x * x))
        wave = sum((c[h - 1] * F.sin(2 * math.pi * h * v / period) + c[n + h - 1] * F.cos(2 * math.pi * h * v / period)
                    for h in range(1, n + 1)), F.lit(0.0))
        factor = factor * (1 + amplitudes[name] * wave / norm)
    return panel.join(drawn, keys).withColumn("factor", factor).withColumn("y_aug", F.col("y") * F.col("factor")).select(
        *panel.columns, "factor", "y_aug")


def positions(panel: DataFrame, keys: list[str] | None = None, order: str = "ds") -> DataFrame:
    """Adds ``t`` (0-based position) and ``n`` (series length)."""
    keys = keys or ["unique_id"]
    return panel.withColumns({
        "t": (F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1).cast("int"),
        "n": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
    })


def transition_weight(t: Column, n: Column) -> Column:
    """Logistic weight in ``t + 1``: 0.1 at ``0.2 n`` and 0.9 at ``0.8 n``."""
    a = math.log(9.0) / (0.3 * n)
    return 1.0 / (1.0 + F.exp(-a * (t + 1 - n / 2.0)))


def blend_pairs(panel: DataFrame) -> DataFrame:
    """Pair series in id order (1st with 2nd, 3rd with 4th) and blend ``c s1 + (1 - c) s2`` by position.

    Series ids are numbered by a distributed global row number, so no task
    holds all series.
    """
    ids = global_row_number(panel.select("unique_id").distinct(), [F.col("unique_id")], "__r")
    ids = ids.withColumn("__r", F.col("__r") - 1)
    pairs = ids.withColumn("__pair", F.floor(F.col("__r") / 2)).withColumn("__side", F.col("__r") % 2)
    first = pairs.filter(F.col("__side") == 0).select("__pair", F.col("unique_id").alias("first_id"))
    second = pairs.filter(F.col("__side") == 1).select("__pair", F.col("unique_id").alias("second_id"))
    pair_ids = first.join(second, "__pair")
    pos = positions(panel).select("unique_id", "t", "n", "y")
    s1 = pos.select(F.col("unique_id").alias("first_id"), "t", F.col("n").alias("n1"), F.col("y").alias("y1"))
    s2 = pos.select(F.col("unique_id").alias("second_id"), "t", F.col("n").alias("n2"), F.col("y").alias("y2"))
    j = pair_ids.join(s1, "first_id").join(s2, ["second_id", "t"])
    n = F.least("n1", "n2")
    c = transition_weight(F.col("t"), n)
    return j.filter(F.col("t") < n).select(
        "first_id", "second_id", "t", c.alias("c"), (c * F.col("y1") + (1 - c) * F.col("y2")).alias("y_blend"))


def mixup_groups(panel: DataFrame, group_size: int = 4, seed: int = 0, length: int | None = None) -> DataFrame:
    """Replace each series in a keyed-random group of ``group_size`` by a random convex mix of the group.

    With ``length`` only the last ``length`` positions of series at least that
    long are used (``t`` counts from the start of that window). Weights are
    Dirichlet(1) draws keyed by (series, partner). Group members join on
    position, so a row meets at most ``group_size`` partners.
    """
    pos = positions(panel)
    if length is not None:
        pos = pos.filter(F.col("n") >= length).withColumn("t", F.col("t") - (F.col("n") - length)).filter(F.col("t") >= 0)
    ids = pos.select("unique_id").distinct().withColumn("__h", keyed_hash_int(seed, "mixup_order", F.col("unique_id")))
    ids = global_row_number(ids, [F.col("__h"), F.col("unique_id")], "__r")
    ids = ids.withColumn("group_id", (F.floor((F.col("__r") - 1) / group_size)).cast("int")).drop("__h", "__r")
    members = ids.select("group_id", F.col("unique_id").alias("partner"))
    wts = ids.join(members, "group_id")
    e = -F.log(keyed_uniform(seed, "mixup_weight", F.col("unique_id"), F.col("partner")))
    wts = wts.withColumn("__e", e)
    wts = wts.withColumn("w", F.col("__e") / F.sum("__e").over(Window.partitionBy("unique_id"))).drop("__e")
    vals = pos.select(F.col("unique_id").alias("partner"), "t", F.col("y").alias("__y"))
    return (
        wts.join(vals, "partner")
        .groupBy("unique_id", "t", "group_id")
        .agg(F.sum(F.col("w") * F.col("__y")).alias("y_mix"))
        .select("unique_id", F.col("t").cast("int"), "group_id", "y_mix")
    )


def level_shifts(panel: DataFrame, spacing: str = "equal", seed: int = 0, keys: list[str] | None = None) -> DataFrame:
    """Multiply by a keyed step function; adds ``segment``, ``factor`` and ``y_aug``.

    ``equal``: 3 to 6 equal segments. ``regular``: segments alternate two
    drawn lengths. ``random``: 1 or 2 breaks at drawn positions. Factors
    alternate U(0.4, 0.8) and U(1, 2) from the first segment (U(0.1, 2) for
    random breaks).
    """
    keys = keys or ["unique_id"]
    kc = [F.col(c) for c in keys]
    p = positions(panel, keys)
    t, n = F.col("t"), F.col("n")
    if spacing == "equal":
        m = int_between(keyed_uniform(seed, "shift_count", *kc), 3, 6)
        seg = F.floor(t * m / n).cast("int")
    elif spacing == "regular":
        l1 = F.greatest(F.lit(1), F.floor(n * uniform_between(keyed_uniform(seed, "shift_len1", *kc), 0.1, 0.3)))
        l2 = F.greatest(F.lit(1), F.floor(n * uniform_between(keyed_uniform(seed, "shift_len2", *kc), 0.1, 0.3)))
        cyc = l1 + l2
        seg = (2 * F.floor(t / cyc) + F.when(F.pmod(t, cyc) >= l1, 1).otherwise(0)).cast("int")
    else:
        n_breaks = int_between(keyed_uniform(seed, "shift_breaks", *kc), 1, 2)
        b1 = F.floor(n * keyed_uniform(seed, "shift_b1", *kc))
        b2 = F.floor(n * keyed_uniform(seed, "shift_b2", *kc))
        lo, hi = F.least(b1, b2), F.greatest(b1, b2)
        seg = F.when(n_breaks == 1, (t >= b1).cast("int")).otherwise((t >= lo).cast("int") + (t >= hi).cast("int"))
    p = p.withColumn("segment", seg)
    u = keyed_uniform(seed, "shift_factor", *kc, F.col("segment"))
    if spacing == "random":
        factor = uniform_between(u, 0.1, 2.0)
    else:
        factor = F.when(F.col("segment") % 2 == 0, uniform_between(u, 0.4, 0.8)).otherwise(uniform_between(u, 1.0, 2.0))
    return p.withColumn("factor", factor).withColumn("y_aug", F.col("y") * F.col("factor")).drop("t", "n")


def add_spikes(panel: DataFrame, pattern: str = "regular", period: int | None = None, width: int | None = None,
               mode: str = "add", seed: int = 0, keys: list[str] | None = None, height: float = 1.0) -> DataFrame:
    """Triangular spikes rising 1 to 3 steps to a peak; adds ``spike`` and ``y_aug``.

    Peaks are placed every ``period`` steps (``regular``), in patches of three
    consecutive periods followed by a gap (``patch``), or independently with
    probability ``1 / period`` (``random``). The bump is ``1 + height * (1 - d / (w + 1))``
    at distance ``d <= w`` from a peak, with a keyed sign. ``mode``: ``add``
    (``y + scale * s``), ``multiply`` (``y * s``) or ``replace`` (``scale * s``),
    where ``scale`` is the series' mean absolute value.
    """
    keys = keys or ["unique_id"]
    kc = [F.col(c) for c in keys]
    p = positions(panel, keys)
    t = F.col("t")
    per = F.lit(period) if period else int_between(keyed_uniform(seed, "spike_period", *kc), 4, 13)
    w = F.lit(width) if width else int_between(keyed_uniform(seed, "spike_width", *kc), 1, 3)
    phase = F.floor(keyed_uniform(seed, "spike_phase", *kc) * per)
    if pattern == "random":
        # Distance to the nearest drawn peak among the candidates within the bump width.
        cand = F.sequence((-w).cast("int"), w.cast("int"))

        def is_peak(at: Column) -> Column:
            return keyed_uniform(seed, "spike_at", *kc, at) < 1.0 / per

        d = F.array_min(F.transform(
            F.filter(cand, lambda o: is_peak(t + o) & (t + o >= 0)), lambda o: F.abs(o)))
        d = F.coalesce(d, F.lit(999))
    else:
        r = F.pmod(t - phase, per)
        d = F.least(r, per - r)
        if pattern == "patch":
            active = F.pmod(F.floor((t - phase + F.floor(per / 2)) / per), F.lit(5)) < 3
            d = F.when(active, d).otherwise(F.lit(999))
    sign = F.when(keyed_uniform(seed, "spike_sign", *kc) < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))
    bump = F.when(d <= w, 1.0 + height * (1 - d / (w + 1))).otherwise(F.lit(0.0))
    s = sign * bump
    scale = F.avg(F.abs("y")).over(Window.partitionBy(*keys))
    if mode == "multiply":
        y_aug = F.when(bump > 0, F.col("y") * F.abs(s)).otherwise(F.col("y"))
    elif mode == "replace":
        y_aug = F.when(bump > 0, scale * s).otherwise(F.col("y"))
    else:
        y_aug = F.col("y") + scale * s
    return p.withColumn("spike", s).withColumn("y_aug", y_aug).drop("n")


def level_factors(window: Column, keys: list[Column], seed: int = 0) -> Column:
    """A factor for each value of an array: three to six equal segments with levels as in ``level_shifts``."""
    segments = int_between(keyed_uniform(seed, "shift_count", *keys), 3, 6)

    def level(k: Column) -> Column:
        u = keyed_uniform(seed, "shift_factor", *keys, k)
        return F.when(k % 2 == 0, uniform_between(u, 0.4, 0.8)).otherwise(uniform_between(u, 1.0, 2.0))

    levels = F.transform(F.sequence(F.lit(0), segments - 1), level)
    return F.transform(window, lambda _, t: F.element_at(levels, (F.floor(t * segments / F.size(window)) + 1).cast("int")))


def peak_factors(window: Column, period: Column, keys: list[Column], seed: int = 0) -> Column:
    """A factor for each value of an array: one height in 1.5 to 3 at the seasonal peaks, 1 elsewhere.

    The peaks stand wherever the largest of the first ``period`` values does within its period (the first of equals).
    """
    height = uniform_between(keyed_uniform(seed, "peak_height", *keys), 1.5, 3.0)
    season = F.slice(window, F.lit(1), period)
    peak = F.array_position(season, F.array_max(season)) - 1
    return F.transform(window, lambda _, t: F.when(t % period == peak, height).otherwise(1.0))
