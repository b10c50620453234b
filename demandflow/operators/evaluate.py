"""Forecast scoring: horizon KPIs, MASE, pooled metrics, backtest grids and model comparison.

Per-series statistics are one ``groupBy`` on the series key; summaries over
series are a second, global aggregate whose input is one row per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions.draws import keyed_hash_int
from demandflow.operators.ordering import global_row_number


def block_totals(history: DataFrame, size: int = 4, keys: list[str] | None = None, order: str = "ds",
                 value: str = "y") -> DataFrame:
    """Sums of blocks of ``size`` rows counted back from each series' end; an incomplete oldest block is dropped.

    Columns: ``keys..., block`` (1 = latest), ``block_end``, ``total``.
    """
    keys = keys or ["unique_id"]
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    b = history.withColumn("block", (F.floor((F.row_number().over(w) - 1) / size) + 1).cast("int"))
    return (
        b.groupBy(*keys, "block")
        .agg(F.max(order).alias("block_end"), F.sum(value).alias("total"), F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") == size)
        .drop("__n")
    )


def naive_scale(history: DataFrame, season: int = 1, keys: list[str] | None = None, order: str = "ds",
                value: str = "y") -> DataFrame:
    """Per series: mean ``|y[t] - y[t - season]|`` and the row count ``n_hist``."""
    keys = keys or ["unique_id"]
    w = Window.partitionBy(*keys).orderBy(order)
    d = F.abs(F.col(value) - F.lag(value, season).over(w))
    return history.withColumn("__d", d).groupBy(*keys).agg(
        F.avg("__d").alias("scale"), F.count(F.lit(1)).alias("n_hist"))


def mase(pred: DataFrame, history: DataFrame, season: int = 1, keys: list[str] | None = None,
         actual: str = "y_true", forecast: str = "yhat") -> DataFrame:
    """Per series: MAE of the forecast over the naive in-sample error of its history.

    MASE is null when the history has at most ``season`` rows or its scale is
    below 1e-10.
    """
    keys = keys or ["unique_id"]
    err = pred.groupBy(*keys).agg(F.avg(F.abs(F.col(actual) - F.col(forecast))).alias("mae"))
    sc = naive_scale(history, season, keys)
    out = err.join(sc, keys, "left")
    defined = (F.col("n_hist") > season) & (F.col("scale") >= 1e-10)
    return out.select(*keys, "mae", "scale", F.when(defined, F.col("mae") / F.col("scale")).alias("mase"))


def _smape_200(a: Column, f: Column) -> Column:
    den = F.abs(a) + F.abs(f)
    return F.when(den == 0, F.lit(0.0)).otherwise(200.0 * F.abs(a - f) / den)


def horizon_kpis(pred: DataFrame, history: DataFrame, keys: list[str] | None = None, by: list[str] | None = None,
                 block: int = 4) -> DataFrame:
    """KPIs of horizon totals per series, one row (per ``by`` group).

    Each series' targets are summed (``A`` actual, ``F`` forecast). Over series:
    ``n``, ``n_nonzero``, ``zero_pct``; ``mae_pct`` and ``rmse_pct`` relative to
    the mean actual (1e-5 when zero); ``smape`` on 0-200 with 0/0 = 0, overall
    and over series with ``A > 0``; ``mase`` = mean of defined per-series MASE
    of the totals against the history's ``block``-row totals. Rounded half to
    even as 2, 2, 4, 4, 4 and 1 decimals.
    """
    keys = keys or ["unique_id"]
    by = by or []
    totals = pred.groupBy(*by, *keys).agg(F.sum("y_true").alias("A"), F.sum("yhat").alias("F"))
    blocks = block_totals(history, block, by + keys)
    w = Window.partitionBy(*by, *keys).orderBy("block")
    bscale = (
        blocks.withColumn("__d", F.abs(F.col("total") - F.lead("total").over(w)))
        .groupBy(*by, *keys).agg(F.avg("__d").alias("scale"), F.count(F.lit(1)).alias("n_blocks"))
    )
    per = totals.join(bscale, by + keys, "left")
    defined = (F.col("n_blocks") > 1) & (F.col("scale") >= 1e-10)
    per = per.withColumn("route_mase", F.when(defined, F.abs(F.col("A") - F.col("F")) / F.col("scale")))
    agg = per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("A") > 0).alias("n_nonzero"),
        F.avg("A").alias("__mean_a"),
        F.avg(F.abs(F.col("A") - F.col("F"))).alias("__mae"),
        F.avg(F.pow(F.col("A") - F.col("F"), 2)).alias("__mse"),
        F.avg(_smape_200(F.col("A"), F.col("F"))).alias("__smape"),
        F.avg(F.when(F.col("A") > 0, _smape_200(F.col("A"), F.col("F")))).alias("__smape_nz"),
        F.avg("route_mase").alias("__mase"),
    )
    m = F.when(F.col("__mean_a") == 0, F.lit(1e-5)).otherwise(F.col("__mean_a"))
    return agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        F.col("n_nonzero").cast("bigint").alias("n_nonzero"),
        F.bround(100.0 * (1 - F.col("n_nonzero") / F.col("n")), 1).alias("zero_pct"),
        F.bround(100.0 * F.col("__mae") / m, 2).alias("mae_pct"),
        F.bround(100.0 * F.sqrt("__mse") / m, 2).alias("rmse_pct"),
        F.bround("__smape", 4).alias("smape"),
        F.bround("__smape_nz", 4).alias("smape_nonzero"),
        F.bround("__mase", 4).alias("mase"),
    )


def error_by_group(pred: DataFrame, key: Column, name: str = "origin") -> DataFrame:
    """Per group: actual and forecast totals, rows, non-zero rows, signed error % (1 decimal) and rank."""
    agg = pred.groupBy(key.alias(name)).agg(
        F.sum("y_true").alias("actual"),
        F.sum("yhat").alias("forecast"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("y_true") > 0).alias("n_nonzero"),
    )
    err = F.when(F.col("actual") != 0, F.bround(100.0 * (F.col("forecast") - F.col("actual")) / F.col("actual"), 1))
    ranked = global_row_number(agg, [F.col("actual").desc(), F.col(name).asc()], "rank")
    return ranked.withColumn("error_pct", err).withColumn("rank", F.col("rank").cast("int"))


def series_metrics(pred: DataFrame, history: DataFrame, keys: list[str], season: Column | int = 1,
                   by: list[str] | None = None) -> DataFrame:
    """Per series MASE, MAE, RMSE and sMAPE (0-1 form, 0/0 = 0).

    ``history`` holds each series' scoring window with ``pos`` ordering and an
    optional per-series ``season`` column. MASE is null when the history has at
    most ``season`` values or its scale is below 1e-10.
    """
    by = by or []
    k = by + keys
    den = F.abs(F.col("y_true")) + F.abs(F.col("yhat"))
    err = pred.groupBy(*k).agg(
        F.avg(F.abs(F.col("y_true") - F.col("yhat"))).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("y_true") - F.col("yhat"), 2))).alias("rmse"),
        F.avg(F.when(den == 0, F.lit(0.0)).otherwise(F.abs(F.col("y_true") - F.col("yhat")) / den)).alias("smape"),
    )
    s = season if isinstance(season, Column) else F.lit(season)
    hist = history.withColumn("__s", s)
    # The season varies per series, so the lagged value comes from a self-join on position.
    prev = hist.select(*k, (F.col("pos") + F.col("__s")).alias("pos"), F.col("y").alias("__prev"))
    d = hist.join(prev, k + ["pos"], "inner").withColumn("__d", F.abs(F.col("y") - F.col("__prev")))
    scale = d.groupBy(*k).agg(F.avg("__d").alias("scale"))
    cnt = hist.groupBy(*k).agg(F.count(F.lit(1)).alias("n_hist"), F.first("__s").alias("__season"))
    out = err.join(scale, k, "left").join(cnt, k, "left")
    defined = (F.col("n_hist") > F.col("__season")) & (F.col("scale") >= 1e-10)
    return out.select(*k, F.when(defined, F.col("mae") / F.col("scale")).alias("mase"), "mae", "rmse", "smape")


def pooled_metrics(pred: DataFrame, by: list[str]) -> DataFrame:
    """MSE, MAE, MAPE (fraction) and the signed-denominator sMAPE over all points per group."""
    y, p = F.col("y_true"), F.col("yhat")
    return pred.filter(y.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg(F.pow(y - p, 2)).alias("mse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(1.17e-6))).alias("mape"),
        (200.0 * F.avg(F.abs((y - p) / F.greatest(y + p, F.lit(1e-7))))).alias("smape"),
    )


def scaled_loss(pred: DataFrame, stats: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """MSE and MAE of forecasts after scaling actual and forecast with each series' ``lo``/``hi``."""
    keys = keys or ["unique_id"]
    j = pred.join(stats, keys)
    rng = F.col("hi") - F.col("lo")
    a = (F.col("y_true") - F.col("lo")) / rng
    f = (F.col("yhat") - F.col("lo")) / rng
    return j.agg(F.count(F.lit(1)).alias("n_points"), F.avg(F.pow(a - f, 2)).alias("mse"), F.avg(F.abs(a - f)).alias("mae"))


# ----------------------------------------------------------------------------------------------
# Stored model scores.

SETTING_PATTERN = r"^([0-9]+)_([0-9]+)(_([0-9]+))?$"


def parse_settings(scores: DataFrame) -> DataFrame:
    """Adds ``context`` and ``horizon`` parsed from ``setting``; unparsable settings are dropped."""
    s = F.trim(F.col("setting"))
    ok = s.rlike(SETTING_PATTERN)
    return (
        scores.filter(ok)
        .withColumn("context", F.regexp_extract(s, SETTING_PATTERN, 1).cast("int"))
        .withColumn("horizon", F.regexp_extract(s, SETTING_PATTERN, 2).cast("int"))
    )


def mean_scores(scores: DataFrame) -> DataFrame:
    """Mean of each metric's non-null values per (model, dataset, context, horizon), with the run count."""
    return parse_settings(scores).groupBy("model", "dataset", "context", "horizon").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("mase").alias("mase"), F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"),
        F.avg("smape").alias("smape"),
    )


def score_matrix(scores: DataFrame, metric: str = "mase", negate: list[str] | None = None,
                 fill: float | None = None) -> DataFrame:
    """Mean scores, keeping per (context, horizon) only datasets every model there has a mean for.

    ``negate`` lists metrics whose sign is flipped (scores where higher is
    better). With ``fill`` missing cells (a model without a mean for a dataset
    of its cell) are filled with that value and no dataset is dropped; by
    default nothing is filled.
    """
    m = mean_scores(scores)
    for c in negate or []:
        m = m.withColumn(c, -F.col(c))
    cols = ["dataset", "model", "context", "horizon", "runs", "mase", "mae", "rmse", "smape"]
    if fill is not None:
        cells = m.select("context", "horizon", "dataset").distinct()
        models = m.select("context", "horizon", "model").distinct()
        grid = cells.join(models, ["context", "horizon"])
        full = grid.join(m, ["context", "horizon", "dataset", "model"], "left")
        return full.select(
            "dataset", "model", "context", "horizon", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
            *[F.coalesce(F.col(c), F.lit(float(fill))).alias(c) for c in ("mase", "mae", "rmse", "smape")])
    w_cell = Window.partitionBy("context", "horizon")
    w_ds = Window.partitionBy("context", "horizon", "dataset")
    models_in_cell = F.size(F.collect_set("model").over(w_cell))
    models_with_value = F.size(F.collect_set(F.when(F.col(metric).isNotNull(), F.col("model"))).over(w_ds))
    return (
        m.withColumn("__need", models_in_cell).withColumn("__have", models_with_value)
        .filter(F.col("__have") == F.col("__need"))
        .drop("__need", "__have")
        .select(*cols)
    )


def score_long(matrix: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Melt a score matrix to ``(dataset, model, context, horizon, metric, value)``."""
    metrics = metrics or ["mase", "mae", "rmse", "smape"]
    return matrix.unpivot(["dataset", "model", "context", "horizon"], metrics, "metric", "value")


def compare_models(means: DataFrame, baseline: str, metric: str = "mase") -> DataFrame:
    """Each model against ``baseline`` per key: ``diff`` and a verdict label."""
    keys = ["dataset", "context", "horizon"]
    base = means.filter(F.col("model") == baseline).select(*keys, F.col(metric).alias("__base"))
    other = means.filter((F.col("model") != baseline) & F.col(metric).isNotNull())
    j = other.join(base.filter(F.col("__base").isNotNull()), keys)
    diff = F.col(metric) - F.col("__base")
    verdict = (
        F.when(diff > 0.7, "Way Worse").when(diff > 0.2, "Worse").when(diff > -0.2, "Nearly Equal").otherwise("Better")
    )
    return j.select("model", *keys, diff.alias("diff"), verdict.alias("verdict"))


def score_summary(values: DataFrame, by: list[str], metric: str = "mase",
                  datasets: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation and interpolated quartiles of ``metric`` per group.

    ``datasets`` restricts the summary to a subset of data sets.
    """
    v = values.filter(F.col(metric).isNotNull())
    if datasets is not None:
        v = v.filter(F.col("dataset").isin(datasets))
    return v.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_datasets"),
        F.avg(metric).alias("mean"),
        F.stddev_samp(metric).alias("std"),
        F.percentile(metric, 0.25).alias("q1"),
        F.percentile(metric, 0.5).alias("median"),
        F.percentile(metric, 0.75).alias("q3"),
    )


# Two-tailed Nemenyi critical values q_0.05 for k = 2 .. 10 compared models (Demšar, 2006).
NEMENYI_Q05 = {2: 1.960, 3: 2.343, 4: 2.569, 5: 2.728, 6: 2.850, 7: 2.949, 8: 3.031, 9: 3.102, 10: 3.164}


def rank_models(values: DataFrame, metric: str = "mase") -> DataFrame:
    """Mean rank per model over datasets (ties share the lowest rank) and the Nemenyi critical difference."""
    v = values.filter(F.col(metric).isNotNull())
    ranked = v.withColumn("__rank", F.rank().over(Window.partitionBy("dataset").orderBy(F.col(metric))))
    per_model = ranked.groupBy("model").agg(F.avg("__rank").alias("mean_rank"))
    dims = v.agg(F.count_distinct("dataset").alias("n_datasets"), F.count_distinct("model").alias("__k"))
    q = F.element_at(F.create_map(*[x for kv in NEMENYI_Q05.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]),
                     F.col("__k").cast("int"))
    cd = q * F.sqrt(F.col("__k") * (F.col("__k") + 1) / (6.0 * F.col("n_datasets")))
    return per_model.crossJoin(F.broadcast(dims)).select(
        "model", "mean_rank", F.col("n_datasets").cast("bigint").alias("n_datasets"), cd.alias("cd"))


def inspection_table(history: DataFrame, pred: DataFrame, n_series: int = 6, seed: int = 0,
                     keys: list[str] | None = None) -> DataFrame:
    """A few series picked by keyed hash: history rows (prediction = actual) above their forecast rows."""
    keys = keys or ["unique_id"]
    ids = pred.select(*keys).distinct()
    order = keyed_hash_int(seed, "inspect", *[F.col(k) for k in keys])
    chosen = ids.withColumn("__h", order).orderBy("__h", *keys).limit(n_series).drop("__h")
    h = history.join(chosen, keys, "left_semi").select(
        *keys, "ds", F.lit("history").alias("part"), F.col("y"), F.col("y").alias("yhat"))
    f = pred.join(chosen, keys, "left_semi").select(
        *keys, "ds", F.lit("forecast").alias("part"), F.col("y_true").alias("y"), "yhat")
    return h.unionByName(f)
