"""Forecasters over long panels, one forecast row per series and target step.

Every forecaster keeps the series as the unit of parallelism: windows are
partitioned by the series key, per-series arrays are bounded by the number of
time steps (not by data volume), and only the caller's own model crosses into
Python.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.functions.draws import keyed_hash_int
from demandflow.sources.tables import write_table


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def last_values(history: DataFrame, n, keys: list[str], order: str = "ds", value: str = "y",
                skip_nulls: bool = False) -> DataFrame:
    """Per series the last ``n`` values oldest first, as ``(keys..., last, n_hist)``.

    ``n`` may be an int or a column (a per-series count). ``n_hist`` is the number
    of usable history values.
    """
    h = history.filter(F.col(value).isNotNull()) if skip_nulls else history
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    ranked = h.withColumn("__rn", F.row_number().over(w)).withColumn(
        "__cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    ranked = ranked.filter(F.col("__rn") <= _lit_or_col(n))
    return ranked.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("t"), F.col(value).alias("v")))),
                    lambda s: s["v"]).alias("last"),
        F.max("__cnt").alias("n_hist"),
    )


def seasonal_cycle_value(last: Column, season: Column, step: Column) -> Column:
    """Value of a seasonal cycle at ``step`` (1-based): ``c[((step - 1) mod s) + 1]``.

    With fewer than ``s`` history values every step repeats the last one.
    """
    m = F.size(last)
    idx = F.pmod(step - 1, season) + 1
    return F.when(m >= season, F.element_at(last, idx.cast("int"))).otherwise(F.element_at(last, -1))


def seasonal_naive(history: DataFrame, targets: DataFrame, season=4, keys: list[str] | None = None,
                   order: str = "ds", value: str = "y", floor: float | None = 0.0,
                   skip_nulls: bool = False) -> DataFrame:
    """Repeat the last ``season`` history values over the targets; ``targets`` must carry ``step``.

    ``season`` is an int or a column of ``history`` and ``targets``. Series
    without history give no rows. Adds ``yhat`` (clipped below at ``floor``).
    """
    keys = keys or ["unique_id"]
    if isinstance(season, Column):
        seasons = targets.select(*keys, season.alias("__season")).distinct()
        lv = last_values(history.join(seasons, keys), F.col("__season"), keys, order, value, skip_nulls)
        lv = lv.join(seasons, keys)
        s = F.col("__season")
    else:
        lv = last_values(history, season, keys, order, value, skip_nulls)
        s = F.lit(season)
    out = targets.join(lv, keys, "inner")
    yhat = seasonal_cycle_value(F.col("last"), s, F.col("step"))
    if floor is not None:
        yhat = F.greatest(yhat, F.lit(float(floor)))
    return out.withColumn("yhat", yhat).drop("last", "n_hist", "__season")


def number_steps(targets: DataFrame, keys: list[str] | None = None, order: str = "ds") -> DataFrame:
    """Adds ``step``: 1 for each series' earliest target, counting up."""
    keys = keys or ["unique_id"]
    return targets.withColumn("step", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))


def future_index(history: DataFrame, periods: int = 24, step_days: int = 7, anchor: str = "monday",
                 keys: list[str] | None = None) -> DataFrame:
    """``periods`` dates after each series' last date: ``(keys..., ds, week_idx)``.

    Dates continue the weekly grid (``last + 7 * step``); ``anchor="sunday"``
    moves each date to the following Sunday instead.
    """
    keys = keys or ["unique_id"]
    last = history.groupBy(*keys).agg(F.max("ds").alias("__last"))
    out = last.select(*keys, "__last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("week_idx"))
    ds = F.date_add(F.col("__last"), F.col("week_idx") * step_days)
    if anchor == "sunday":
        ds = F.date_add(ds, 6 - F.weekday(ds))
    return out.select(*keys, ds.alias("ds"), F.col("week_idx").cast("int").alias("week_idx"))


def forecast_table(pred: DataFrame, floor: float = 0.0, block: int = 4, step_col: str = "step") -> DataFrame:
    """Clip ``yhat`` at ``floor`` and add ``month_idx = (step - 1) div block + 1``."""
    return pred.withColumns({
        "yhat": F.greatest(F.col("yhat"), F.lit(float(floor))),
        "month_idx": (F.floor((F.col(step_col) - 1) / block) + 1).cast("int"),
    })


# ----------------------------------------------------------------------------------------------
# Global linear model: one least-squares fit across all scaled series.


def lead_windows(scaled: DataFrame, width: int, keys: list[str] | None = None, value: str = "z",
                 order: str = "ds") -> DataFrame:
    """Every run of ``width`` consecutive rows per series as columns ``v0 .. v{width-1}``."""
    keys = keys or ["unique_id"]
    w = Window.partitionBy(*keys).orderBy(order)
    cols = {f"v{j}": F.lead(value, j).over(w) for j in range(width)}
    return scaled.select(*keys, *[c.alias(n) for n, c in cols.items()]).filter(F.col(f"v{width - 1}").isNotNull())


def fit_global_linear(examples: DataFrame, n_inputs: int = 8, horizon: int = 4, rcond: float = 1e-12) -> list[np.ndarray]:
    """Least-norm least-squares coefficients, one vector (intercept + inputs) per horizon step.

    ``examples`` has ``v0 .. v{n_inputs + horizon - 1}``. The normal equations
    ``X'X`` and ``X'y`` are summed in one distributed aggregate (a fixed number
    of sums, whatever the row count); only that small matrix reaches the driver.
    """
    d = n_inputs + 1
    xs = [F.lit(1.0)] + [F.col(f"v{j}") for j in range(n_inputs)]
    sums = []
    for a in range(d):
        for b in range(a, d):
            sums.append(F.sum(xs[a] * xs[b]).alias(f"xx_{a}_{b}"))
    for k in range(horizon):
        yk = F.col(f"v{n_inputs + k}")
        for a in range(d):
            sums.append(F.sum(xs[a] * yk).alias(f"xy_{k}_{a}"))
    row = examples.agg(*sums).first()
    xtx = np.zeros((d, d))
    for a in range(d):
        for b in range(a, d):
            xtx[a, b] = xtx[b, a] = row[f"xx_{a}_{b}"] or 0.0
    pinv = np.linalg.pinv(xtx, rcond=rcond, hermitian=True)
    coefs = []
    for k in range(horizon):
        xty = np.array([row[f"xy_{k}_{a}"] or 0.0 for a in range(d)])
        coefs.append(pinv @ xty)
    return coefs


def coefficient_table(spark, coefs: list[np.ndarray]) -> DataFrame:
    """Coefficients as rows ``(step, intercept, weights)``; weights apply to inputs oldest first."""
    rows = [(k + 1, float(c[0]), [float(x) for x in c[1:]]) for k, c in enumerate(coefs)]
    return spark.createDataFrame(rows, "step int, intercept double, weights array<double>")


def apply_linear(inputs: Column, intercept: Column, weights: Column) -> Column:
    """``intercept + sum(weights[i] * inputs[i])`` over two equally long arrays."""
    pairs = F.arrays_zip(weights.alias("w"), inputs.alias("x"))
    return intercept + F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + p["w"] * p["x"])


def recursive_linear(history_arr: Column, intercept: float, weights: list[float], steps: int,
                     eps: float = 1e-3) -> Column:
    """Extend a history array by ``steps`` one-step predictions in original units.

    Each step rescales the whole (growing) history by its min and max, applies
    the one-step model to the last ``len(weights)`` scaled values, maps the
    prediction back and appends it unclipped. Runs as one JVM-side ``aggregate``.
    """
    n_in = len(weights)
    w = F.array(*[F.lit(float(x)) for x in weights])

    def step(acc: Column, _k: Column) -> Column:
        lo = F.array_min(acc) - eps
        hi = F.array_max(acc) + eps
        last = F.slice(acc, -n_in, n_in)
        scaled = F.transform(last, lambda v: (v - lo) / (hi - lo))
        p = apply_linear(scaled, F.lit(float(intercept)), w)
        return F.concat(acc, F.array(lo + (hi - lo) * p))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), history_arr, step)


# ----------------------------------------------------------------------------------------------
# A caller's model, run per series inside Arrow batches.

Predictor = Callable[[np.ndarray, pd.DataFrame, pd.DataFrame], np.ndarray]


def forecast_with(history: DataFrame, targets: DataFrame, predictor: Predictor, keys: list[str] | None = None,
                  scaler: str = "min_max", eps: float = 1e-3, floor: float | None = 0.0) -> DataFrame:
    """Distributed inference with a caller's model.

    Per series: scale the history (``min_max`` with ``eps`` margin, ``robust`` or
    ``identity``), add calendar features, call ``predictor(scaled_history,
    history_calendar, target_calendar)`` once for the whole horizon, unscale and
    clip. Series that lack history or targets are skipped. History and targets
    meet in one ``cogroup`` by series key, so each series is handled in one task.
    A large stored model is better run by ``forecast_arrays``, which loads it once per task.
    """
    keys = keys or ["unique_id"]
    key_types = ", ".join(f"{k} {dict(targets.dtypes)[k]}" for k in keys)
    schema = f"{key_types}, ds {dict(targets.dtypes)['ds']}, step int, yhat double"

    def run(h: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if h.empty or t.empty:
            return pd.DataFrame(columns=keys + ["ds", "step", "yhat"])
        h = h.sort_values("ds")
        t = t.sort_values("ds")
        y = h["y"].to_numpy(dtype=float)
        valid = y[~np.isnan(y)]
        if valid.size == 0:
            return pd.DataFrame(columns=keys + ["ds", "step", "yhat"])
        if scaler == "min_max":
            lo, hi = valid.min() - eps, valid.max() + eps
            center, scale = lo, hi - lo
        elif scaler == "robust":
            center = float(np.sort(valid)[(valid.size - 1) // 2])
            q1, q3 = np.quantile(valid, [0.25, 0.75])
            scale = q3 - q1 + eps
        else:
            center, scale = 0.0, 1.0
        z = np.where(np.isnan(y), 0.0, (y - center) / scale)
        pred = np.asarray(predictor(z, _calendar(h["ds"]), _calendar(t["ds"])), dtype=float)[: len(t)]
        yhat = pred * scale + center
        if floor is not None:
            yhat = np.maximum(yhat, floor)
        out = t[keys + ["ds"]].copy()
        out["step"] = np.arange(1, len(t) + 1, dtype="int32")
        out["yhat"] = yhat
        return out

    # Fresh aliases: history and targets often come from the same plan, and the
    # co-group must not confuse their columns.
    h = history.select(*[F.col(c).alias(c) for c in keys + ["ds", "y"]])
    t = targets.select(*[F.col(c).alias(c) for c in keys + ["ds"]])
    return h.groupBy(*keys).cogroup(t.groupBy(*keys)).applyInPandas(run, schema)


def forecast_recursive(history: DataFrame, targets: DataFrame, predictor: Predictor, keys: list[str] | None = None,
                       eps: float = 1e-3, floor: float | None = 0.0) -> DataFrame:
    """A caller's one-step model applied step by step, each prediction appended in original units.

    Per series and step: rescale the whole (growing) history by its min and
    max, ask ``predictor`` for one step, map it back and append it unclipped.
    The history's calendar grows with it; rows without a value are left out of both.
    Runs in the same co-grouped task per series as ``forecast_with``.
    """
    keys = keys or ["unique_id"]
    key_types = ", ".join(f"{k} {dict(targets.dtypes)[k]}" for k in keys)
    schema = f"{key_types}, ds {dict(targets.dtypes)['ds']}, step int, yhat double"

    def run(h: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if h.empty or t.empty:
            return pd.DataFrame(columns=keys + ["ds", "step", "yhat"])
        h, t = h.sort_values("ds"), t.sort_values("ds")
        h = h[h["y"].notna()]
        vals = [float(v) for v in h["y"]]
        if not vals:
            return pd.DataFrame(columns=keys + ["ds", "step", "yhat"])
        calendar = pd.concat([_calendar(h["ds"]), _calendar(t["ds"])], ignore_index=True)
        out = []
        for i in range(len(t)):
            lo, hi = min(vals) - eps, max(vals) + eps
            z = (np.asarray(vals) - lo) / (hi - lo)
            n = len(vals)
            p = float(np.asarray(predictor(z, calendar[:n], calendar[n:n + 1].reset_index(drop=True)), dtype=float)[0])
            v = lo + (hi - lo) * p
            vals.append(v)
            out.append(v if floor is None else max(v, floor))
        res = t[keys + ["ds"]].copy()
        res["step"] = np.arange(1, len(t) + 1, dtype="int32")
        res["yhat"] = out
        return res

    hs = history.select(*[F.col(c).alias(c) for c in keys + ["ds", "y"]])
    ts = targets.select(*[F.col(c).alias(c) for c in keys + ["ds"]])
    return hs.groupBy(*keys).cogroup(ts.groupBy(*keys)).applyInPandas(run, schema)


def _calendar(ds: pd.Series) -> pd.DataFrame:
    d = pd.to_datetime(ds)
    return pd.DataFrame({
        "year": d.dt.year, "month": d.dt.month, "day": d.dt.day, "weekday": d.dt.weekday + 1,
        "day_of_year": d.dt.dayofyear,
    }).reset_index(drop=True)


def seasonal_mean_predictor(season: int = 4, cycles: int = 3) -> Predictor:
    """A closed-form stand-in model: the mean of the last ``cycles`` seasonal cycles, repeated."""
    def predict(z: np.ndarray, hist_cal: pd.DataFrame, target_cal: pd.DataFrame) -> np.ndarray:
        h = len(target_cal)
        m = min(len(z), season * cycles)
        tail = z[len(z) - m:]
        if m >= season:
            usable = tail[len(tail) - (len(tail) // season) * season:].reshape(-1, season)
            cycle = usable.mean(axis=0)
        else:
            cycle = np.repeat(tail[-1], season)
        return np.array([cycle[k % season] for k in range(h)])
    return predict


# ----------------------------------------------------------------------------------------------
# Stored models over packed histories.

# Takes equally long histories (rows) and a number of steps; returns one row of forecasts for each history.
ArrayModel = Callable[[np.ndarray, int], np.ndarray]


def exponential_smoothing(a: float = 0.3) -> ArrayModel:
    """Forecast every step by the last level, which moves towards each new value by the share ``a``."""
    def forecast(histories: np.ndarray, horizon: int) -> np.ndarray:
        level = histories[:, 0]
        for value in histories.T[1:]:
            level = a * value + (1 - a) * level
        return np.repeat(level[:, None], horizon, axis=1)
    return forecast


def save_model(spark: SparkSession, model: ArrayModel | CalendarModel, path: str) -> None:
    """Store ``model`` as a new one-row table, which any file system that Spark knows can hold."""
    write_table(spark.createDataFrame([(cloudpickle.dumps(model),)], "model binary").coalesce(1), path)


def forecast_arrays(series: DataFrame, path: str, horizon: int, inputs: str = "inputs") -> DataFrame:
    """Forecast packed series with the model stored at ``path``, which every task loads once.

    ``inputs`` holds one or more equally long histories per series, the members of an ensemble. They give way to
    ``yhat``, the mean of the members' forecasts; the other columns stay. Stored models are code: load only your own.
    """
    stored = series.sparkSession.sparkContext.broadcast(bytes(series.sparkSession.read.parquet(path).first()["model"]))
    kept = [c for c in series.columns if c != inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(stored.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            members = batch.column(inputs).flatten()
            histories = members.flatten().to_numpy(zero_copy_only=False).reshape(len(members), -1)
            yhat = np.asarray(model(histories, horizon), float).reshape(batch.num_rows, -1, horizon).mean(axis=1)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * horizon)
            packed = pa.ListArray.from_arrays(ends, pa.array(yhat.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), packed], names=[*kept, "yhat"])

    return series.mapInArrow(run, series.select(*kept).withColumn("yhat", F.array(F.lit(0.0))).schema)


# Takes scaled histories (series by weeks) and the calendars of their past and target dates (series by dates by
# ``CALENDAR``); returns one row of scaled forecasts for each series.
CalendarModel = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
CALENDAR = ["year", "month", "day", "weekday", "day_of_year"]


def calendar_fields(days: np.ndarray) -> np.ndarray:
    """``CALENDAR`` of each date, given as days since 1970; Monday is weekday 1."""
    date = days.astype("datetime64[D]")
    month, year = date.astype("datetime64[M]"), date.astype("datetime64[Y]")
    return np.stack([year.astype(int) + 1970, month.astype(int) % 12 + 1, (date - month).astype(int) + 1, (days + 3) % 7 + 1,
                     (date - year).astype(int) + 1], axis=-1)


def seasonal_mean_model(season: int = 4, cycles: int = 3) -> CalendarModel:
    """``seasonal_mean_predictor`` for many series at once."""
    def forecast(z: np.ndarray, past: np.ndarray, ahead: np.ndarray) -> np.ndarray:
        whole = min(z.shape[1], season * cycles) // season * season
        cycle = z[:, z.shape[1] - whole :].reshape(len(z), -1, season).mean(axis=1) if whole else np.repeat(z[:, -1:], season, axis=1)
        return cycle[:, np.arange(ahead.shape[1]) % season]
    return forecast


def _scale(y: np.ndarray, method: str, eps: float) -> tuple[np.ndarray, np.ndarray]:
    """Centre and width of each row, missing values left out."""
    if method == "min_max":
        low, high = np.nanmin(y, axis=1) - eps, np.nanmax(y, axis=1) + eps
        return low[:, None], (high - low)[:, None]
    if method == "robust":
        q1, q3 = np.nanquantile(y, [0.25, 0.75], axis=1)
        return np.nanquantile(y, 0.5, axis=1, method="lower")[:, None], (q3 - q1 + eps)[:, None]
    return np.zeros((len(y), 1)), np.ones((len(y), 1))


def forecast_stored(history: DataFrame, targets: DataFrame, path: str, keys: list[str] | None = None, scaler: str = "min_max",
                    eps: float = 1e-3, floor: float | None = 0.0, recursive: bool = False) -> DataFrame:
    """Forecast all ``targets`` with the ``CalendarModel`` stored at ``path`` (see ``save_model``), which every task loads once.

    Histories and dates are packed into one row per series. Each Arrow batch is scaled and given to the model by
    series of equal length, so its calls grow with the lengths that occur, not with the series. Missing values are 0 after
    scaling. With ``recursive`` the model predicts one step at a time: each prediction joins the histories in original
    units before they are scaled again. Returns the keys, ``ds``, ``step`` and ``yhat``; series without any value are left out.
    """
    keys = keys or ["unique_id"]
    stored = history.sparkSession.sparkContext.broadcast(bytes(history.sparkSession.read.parquet(path).first()["model"]))
    packed = lambda df, name, *columns: df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("ds", *columns))).alias(name))
    days = lambda rows: F.transform(rows, lambda r: F.unix_date(r["ds"].cast("date")))
    series = packed(history, "past", F.col("y").cast("double").alias("y")).where(F.exists("past", lambda r: r["y"].isNotNull()))
    series = series.join(packed(targets, "ahead"), keys).select(
        *keys, F.transform("ahead", lambda r: r["ds"]).alias("ds"), F.transform("past", lambda r: F.coalesce(r["y"], F.lit(float("nan")))).alias("y"),
        days(F.col("past")).alias("past"), days(F.col("ahead")).alias("ahead"))

    def predict(model: CalendarModel, y: np.ndarray, past: np.ndarray, ahead: np.ndarray) -> np.ndarray:
        center, width = _scale(y, scaler, eps)
        z = np.nan_to_num((y - center) / width)
        return np.asarray(model(z, calendar_fields(past), calendar_fields(ahead)), float)[:, : ahead.shape[1]] * width + center

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(stored.value)
        for batch in batches:
            columns = [batch.column(c) for c in ("y", "past", "ahead")]
            sizes = np.stack([np.diff(c.offsets.to_numpy()) for c in columns[1:]], axis=1)
            out = np.empty(batch.num_rows, object)
            for n, steps in np.unique(sizes, axis=0):
                rows = np.flatnonzero((sizes == (n, steps)).all(axis=1))
                y, past, ahead = (c.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1) for c in columns)
                for k in range(steps if recursive else 0):
                    y = np.append(y, predict(model, y, past, ahead[:, k : k + 1]), axis=1)
                    past = np.append(past, ahead[:, k : k + 1], axis=1)
                yhat = y[:, n:] if recursive else predict(model, y, past, ahead)
                out[rows] = list(yhat)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in [*keys, "ds"]), pa.array(out, pa.list_(pa.float64()))], names=[*keys, "ds", "yhat"])

    found = series.mapInArrow(run, series.select(*keys, "ds").withColumn("yhat", F.array(F.lit(0.0))).schema)
    found = found.select(*keys, F.posexplode(F.arrays_zip("ds", "yhat")).alias("step", "v"))
    yhat = F.col("v.yhat") if floor is None else F.greatest(F.col("v.yhat"), F.lit(float(floor)))
    return found.select(*keys, "v.ds", (F.col("step") + 1).alias("step"), yhat.alias("yhat"))


# ----------------------------------------------------------------------------------------------
# Dropout ensembles and sampled paths.


def drop_counts(n: int, members: int = 4, max_drop: float = 0.4) -> list[int]:
    """Points member ``i`` drops from ``n`` history values: ``int(linspace(0, n * max_drop, members)[i])``."""
    return [int(x) for x in np.linspace(0, n * max_drop, members)]


def thinned_arrays(hist: Column, key: Column, length: int, drops: list[int], seed: int = 0) -> Column:
    """One history per ensemble member: ``hist`` of ``length`` values without the member's keyed-random ones.

    The gap is filled in front with the smallest value left, so that all members are equally long.
    """
    def member(number: int, drop: int) -> Column:
        draw = lambda p: F.md5(F.concat_ws(":", F.lit(f"{seed}:drop"), key.cast("string"), F.lit(str(number)), p.cast("string")))
        drawn = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda p: F.struct(draw(p).alias("h"), p.alias("p"))))
        left = F.array_sort(F.transform(F.slice(drawn, drop + 1, length - drop), lambda d: d["p"]))
        values = F.transform(left, lambda p: F.element_at(hist, p + 1))
        return F.concat(F.array_repeat(F.array_min(values), drop), values)

    return F.array(*[member(i, d) for i, d in enumerate(drops)])


def thinned_histories(history: DataFrame, members: int = 4, max_drop: float = 0.4, seed: int = 0,
                      keys: list[str] | None = None) -> DataFrame:
    """History rows of every ensemble member after it drops its keyed-random points.

    Member ``i`` drops ``floor(i * n * max_drop / (members - 1))`` points (the
    linspace rule) chosen by the smallest keyed hashes of ``(member, key, ds)``.
    Adds ``member``.
    """
    keys = keys or ["unique_id"]
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    exp = history.withColumn("__n", n).withColumn("member", F.explode(F.sequence(F.lit(0), F.lit(members - 1))))
    denom = max(members - 1, 1)
    drop = F.floor(F.col("member") * F.col("__n") * max_drop / denom + 1e-9)
    rank = F.row_number().over(
        Window.partitionBy(*keys, "member").orderBy(keyed_hash_int(seed, "dropout", F.col("member"), *[F.col(k) for k in keys], F.col("ds")), "ds"))
    return exp.withColumn("__r", rank).filter(F.col("__r") > drop).drop("__r", "__n")


def combine_members(pred: DataFrame, keys: list[str], how: str = "mean") -> DataFrame:
    """Combine member forecasts per series and step by mean or interpolated median."""
    agg = F.avg("yhat") if how == "mean" else F.median("yhat")
    return pred.groupBy(*keys, "ds", "step").agg(agg.alias("yhat"), F.count(F.lit(1)).alias("members"))


def sample_quantiles(samples: DataFrame, q: float = 0.5, keys: list[str] | None = None) -> DataFrame:
    """Reduce sampled paths to the interpolated ``q`` quantile per series and step."""
    keys = keys or ["unique_id"]
    return samples.groupBy(*keys, "ds", "step").agg(
        F.percentile("value", q).alias("yhat"), F.count(F.lit(1)).alias("n_paths"))
