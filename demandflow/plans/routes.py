"""Route forecasting jobs: backtests, KPIs, model features, augmentations and future demand.

All start from ``model_splits`` (one dense row per kept route and week).
History means the train and validation weeks, targets the test weeks; every
per-route statistic comes from history rows only.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.functions.draws import keyed_uniform
from demandflow.functions.text import route_part
from demandflow.operators import augment as A
from demandflow.operators import evaluate as E
from demandflow.operators import features as X
from demandflow.operators import forecast as FC
from demandflow.plans.benchmark import packs
from demandflow.plans.marketplace import model_splits, splits_of_panel, weekly_route_panel
from demandflow.sources.tables import checkpoint_dir, materialize, write_table

KPI_COLUMNS = ["n", "n_nonzero", "zero_pct", "mae_pct", "rmse_pct", "smape", "smape_nonzero", "mase"]


def history_and_targets(splits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and validation rows, and test rows numbered by ``step``."""
    hist = splits.filter(F.col("split") != "test").select("unique_id", "ds", "y")
    tgt = FC.number_steps(splits.filter(F.col("split") == "test").select("unique_id", "ds", "y"))
    return hist, tgt


def seasonal_naive_backtest(splits: DataFrame, season: int = 4) -> DataFrame:
    """Four-week seasonal naive forecast of each route's test weeks with actuals and planning month."""
    hist, tgt = history_and_targets(splits)
    pred = FC.seasonal_naive(hist, tgt, season=season)
    pred = FC.forecast_table(pred)
    return pred.select("unique_id", "ds", F.col("step").cast("int"), "month_idx",
                       F.col("y").alias("y_true"), "yhat")


def backtest_seasonal_naive(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal naive backtest rows ``(unique_id, ds, step, month_idx, y_true, yhat)``."""
    return seasonal_naive_backtest(model_splits(spark, root))


def backtest_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Horizon KPIs of the seasonal naive backtest in one row."""
    splits = model_splits(spark, root)
    hist, _ = history_and_targets(splits)
    return E.horizon_kpis(seasonal_naive_backtest(splits), hist).select(*KPI_COLUMNS)


def backtest_mase(spark: SparkSession, root: str) -> DataFrame:
    """Per-route MASE of the seasonal naive backtest against the one-step naive error of the history."""
    splits = model_splits(spark, root)
    hist, _ = history_and_targets(splits)
    return E.mase(seasonal_naive_backtest(splits), hist, season=1)


def history_block_totals(spark: SparkSession, root: str, size: int = 4) -> DataFrame:
    """Four-week history totals per route counted back from its last history week."""
    hist, _ = history_and_targets(model_splits(spark, root))
    return E.block_totals(hist, size).select("unique_id", "block", "block_end", "total")


def errors_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Backtest actual and forecast totals per origin region, largest actual first."""
    pred = backtest_seasonal_naive(spark, root)
    return E.error_by_group(pred, route_part(F.col("unique_id"), "origin"), "origin").select(
        "origin", "actual", "forecast", "n_rows", "n_nonzero", "error_pct", "rank")


def inspection_sample(spark: SparkSession, root: str, n_series: int = 6, seed: int = 0) -> DataFrame:
    """History and backtest forecast of a few keyed-random routes, stacked for review."""
    splits = model_splits(spark, root)
    hist, _ = history_and_targets(splits)
    return E.inspection_table(hist, seasonal_naive_backtest(splits), n_series, seed)


def future_route_demand(spark: SparkSession, root: str, periods: int = 24) -> DataFrame:
    """Seasonal naive forecast of ``periods`` future weeks from each route's full history."""
    return _future_demand(model_splits(spark, root), periods)


def _future_demand(splits: DataFrame, periods: int) -> DataFrame:
    splits = splits.select("unique_id", "ds", "y")
    future = FC.future_index(splits, periods)
    pred = FC.seasonal_naive(splits, future.withColumn("step", F.col("week_idx")), season=4)
    pred = FC.forecast_table(pred, step_col="week_idx")
    return pred.select("unique_id", "ds", "week_idx", "month_idx", "yhat")


def all_route_demand(spark: SparkSession, root: str, periods: int = 24) -> DataFrame:
    """Forecast of ``periods`` future weeks for every active route, so that a plan sees the whole network.

    Routes with enough history have ``source`` 'own' and the forecast of ``future_route_demand``. The others are too
    sparse for one: their volumes are pooled per destination, the pool is forecast by repeating its last four weeks, and
    each route gets its share of the pool's volume in the last twelve weeks (``source`` 'pooled'). Routes without
    lines in these weeks are left out.
    """
    panel = materialize(weekly_route_panel(spark, root).select("unique_id", "ds", "y"))
    splits = splits_of_panel(panel, strict=False)
    own = _future_demand(splits, periods).withColumn("source", F.lit("own"))
    back = F.floor(F.datediff("last", "ds") / 7).cast("int")
    recent = panel.join(splits.select("unique_id").distinct(), "unique_id", "left_anti").crossJoin(
        F.broadcast(panel.agg(F.max("ds").alias("last")))).withColumn("back", back).where("back < 12")
    last_weeks = [F.sum(F.when(F.col("back") == week, F.col("y")).otherwise(0.0)) for week in (3, 2, 1, 0)]
    members = recent.groupBy("unique_id", route_part("unique_id", "destination").alias("destination"), "last").agg(F.sum("y").alias("y"))
    pools = recent.groupBy(route_part("unique_id", "destination").alias("destination")).agg(
        F.sum("y").alias("total"), F.array(*last_weeks).alias("weeks"))
    steps = members.join(pools, "destination").withColumn("week_idx", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    share = F.coalesce(F.try_divide("y", "total"), F.lit(0.0))
    pooled = steps.select("unique_id", F.date_add("last", F.col("week_idx") * 7).alias("ds"), "week_idx",
                          (F.col("weeks")[(F.col("week_idx") - 1) % 4] * share).alias("yhat"), F.lit("pooled").alias("source"))
    pooled = FC.forecast_table(pooled, step_col="week_idx")
    return own.unionByName(pooled).select("unique_id", "ds", "week_idx", "month_idx", "source", "yhat")


def run_all_route_demand(spark: SparkSession, root: str, out_dir: str, periods: int = 24) -> DataFrame:
    """Write the forecast of the whole network sorted by route and date; return it as written."""
    path = os.path.join(out_dir, "future_forecast")
    write_table(all_route_demand(spark, root, periods), path, order_by=["unique_id", "ds"])
    return spark.read.parquet(path)


def run_future_route_demand(spark: SparkSession, root: str, out_dir: str, periods: int = 24) -> DataFrame:
    """Write the future forecast table sorted by route and date; return it as written."""
    path = os.path.join(out_dir, "future_forecast")
    write_table(future_route_demand(spark, root, periods), path, order_by=["unique_id", "ds"])
    return spark.read.parquet(path)


# ----------------------------------------------------------------------------------------------
# Scaling and model inputs.


def minmax_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Every row scaled by its route's history min and max (margin 0.001)."""
    splits = model_splits(spark, root)
    hist, _ = history_and_targets(splits)
    stats = X.minmax_stats(hist)
    return X.apply_scale(splits, stats).select("unique_id", "ds", "y", "y_scaled", "lo", "hi")


def scale_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Test weeks scaled with history statistics and mapped back; ``y_back`` equals ``y``."""
    splits = model_splits(spark, root)
    hist, tgt = history_and_targets(splits)
    scaled = X.apply_scale(tgt, X.minmax_stats(hist))
    return X.inverse_scale(scaled).select("unique_id", "ds", "y", "y_scaled", "y_back")


def scaled_training_loss(spark: SparkSession, root: str) -> DataFrame:
    """MSE and MAE of the seasonal naive backtest on min-max scaled values."""
    splits = model_splits(spark, root)
    hist, _ = history_and_targets(splits)
    return E.scaled_loss(seasonal_naive_backtest(splits), X.minmax_stats(hist))


def cyclic_encoding(spark: SparkSession, root: str) -> DataFrame:
    """36 sine and cosine calendar values per route and week."""
    return X.cyclic_time_features(model_splits(spark, root)).select("unique_id", "ds", "enc")


def position_encoding(spark: SparkSession, root: str) -> DataFrame:
    """36-value sinusoidal encoding of each row's position within its route."""
    return X.position_features(model_splits(spark, root)).select("unique_id", "ds", "pos", "enc")


def perturbed_histories(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """History rows with constant routes' first point lifted by a keyed amount in [0.1, 1)."""
    hist, _ = history_and_targets(model_splits(spark, root))
    return X.perturb_constant(hist, seed).select("unique_id", "ds", "y")


def lag_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Dilated past values (kernel 5, dilations 1, 2, 4, 8) per route and week."""
    return X.lag_features(model_splits(spark, root)).select("unique_id", "ds", "lags")


def training_windows(spark: SparkSession, root: str, context: int = 32, horizon: int = 4) -> DataFrame:
    """One example per route and task: history window and raw or running-mean targets."""
    return X.training_examples(model_splits(spark, root).select("unique_id", "ds", "y"), context, horizon)


def sampled_training_windows(spark: SparkSession, root: str, mode: str = "slice", seed: int = 0) -> DataFrame:
    """One random-length training window per route with the kept target steps."""
    return X.sample_windows(model_splits(spark, root).select("unique_id", "ds", "y"), mode=mode, seed=seed)


def mixed_batches(spark: SparkSession, root: str, size: int = 64, fraction: float = 0.7, batches: int = 4,
                  seed: int = 0) -> DataFrame:
    """Training batches mixing route series and benchmark series."""
    a = model_splits(spark, root).select(F.col("unique_id").alias("series_key")).distinct()
    b = packs(spark, root).select(F.col("series_id").cast("string").alias("series_key"))
    return X.mix_sources(a, b, size, fraction, batches, seed)


PERIODS = {"h": 24, "D": 7, "W": 4, "M": 12, "Q": 4}  # values in a season, by frequency
AUGMENTS = ["none", "shift", "spike"]


def training_batches(spark: SparkSession, root: str, size: int = 64, fraction: float = 0.7, batches: int = 4, seed: int = 0) -> DataFrame:
    """Augmented training batches from routes (source ``a``) and benchmark series (``b``) of at least 11 values, none missing.

    Each batch draws its series as ``mixed_batches`` does. A row is the end of its series, of random length and times
    ``factor``, cut into ``history`` and ``target``. By its slot it is left as it is, gets shifted levels or gets spikes on
    its seasonal peaks, and is trained on the targets themselves (task 0) or their running means (task 1).
    """
    a = X.series_arrays(model_splits(spark, root)).select(F.col("unique_id").alias("series_key"), F.lit(PERIODS["W"]).alias("period"), F.col("vals").alias("values"))
    period = F.element_at(F.create_map(*[F.lit(x) for pair in PERIODS.items() for x in pair]), F.col("freq"))
    b = packs(spark, root).select(F.col("series_id").cast("string").alias("series_key"), period.alias("period"), F.col("target").alias("values"))
    usable = (F.size("values") >= 11) & ~F.exists("values", lambda v: v.isNull())
    series = {"a": a.where(usable), "b": b.where(usable)}
    drawn = materialize(X.mix_sources(series["a"], series["b"], size, fraction, batches, seed))  # at most size * batches rows
    rows = [df.join(F.broadcast(drawn.where(F.col("source") == name)), "series_key") for name, df in series.items()]

    keys = [F.col(c) for c in ("batch", "source", "series_key")]
    context_len, horizon_len = X.window_lengths(F.size("values"), keys, seed=seed)
    rows = rows[0].unionByName(rows[1]).withColumns({"context_len": context_len, "horizon_len": horizon_len})
    length = F.col("context_len") + F.col("horizon_len")
    kind = F.col("slot") % len(AUGMENTS)
    rows = rows.withColumns({"window": F.slice("values", F.size("values") - length + 1, length), "augment": F.element_at(F.array(*map(F.lit, AUGMENTS)), kind + 1),
                             "task": F.floor(F.col("slot") / len(AUGMENTS)).cast("int") % 2})
    window = F.col("window")
    factor = F.when(kind == 1, A.level_factors(window, keys, seed)).when(kind == 2, A.peak_factors(window, F.col("period"), keys, seed))
    rows = rows.withColumn("factor", F.coalesce(factor, F.transform(window, lambda _: F.lit(1.0))))
    rows = rows.withColumn("scaled", F.zip_with("window", "factor", lambda x, f: x * f))
    target = F.slice("scaled", F.col("context_len") + 1, F.col("horizon_len"))
    return rows.withColumn("target", target).select(
        "batch", "slot", "source", "series_key", "augment", "period", "factor", F.slice("scaled", F.lit(1), F.col("context_len")).alias("history"),
        F.when(F.col("task") == 0, F.col("target")).otherwise(X.running_means(F.col("target"))).alias("target"), "task")


# ----------------------------------------------------------------------------------------------
# Augmentations.


def trend_variants(spark: SparkSession, root: str, linear: float = 0.002, exp: float = 1.001,
                   offset: float = 0.0, mode: str = "multiply") -> DataFrame:
    return A.add_trend(model_splits(spark, root), linear, exp, offset, mode).select("unique_id", "ds", "y", "y_aug")


def noise_variants(spark: SparkSession, root: str, k: float = 2.0, scale: float = 0.1, seed: int = 0) -> DataFrame:
    return A.add_noise(model_splits(spark, root), k, scale, seed).select("unique_id", "ds", "y", "y_aug")


def seasonal_variants(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    return A.add_seasonality(model_splits(spark, root), seed=seed).select("unique_id", "ds", "y", "factor", "y_aug")


def blended_pairs(spark: SparkSession, root: str) -> DataFrame:
    return A.blend_pairs(model_splits(spark, root))


def mixup_variants(spark: SparkSession, root: str, group_size: int = 4, length: int = 52, seed: int = 0) -> DataFrame:
    return A.mixup_groups(model_splits(spark, root), group_size, seed, length)


def level_shift_variants(spark: SparkSession, root: str, spacing: str = "equal", seed: int = 0) -> DataFrame:
    return A.level_shifts(model_splits(spark, root), spacing, seed).select("unique_id", "ds", "segment", "factor", "y_aug")


def spike_variants(spark: SparkSession, root: str, pattern: str = "regular", mode: str = "add", seed: int = 0) -> DataFrame:
    return A.add_spikes(model_splits(spark, root), pattern=pattern, mode=mode, seed=seed).select(
        "unique_id", "ds", "t", "y", "spike", "y_aug")


def noise_stress_kpis(spark: SparkSession, root: str, k: float = 2.0, scale: float = 0.1, seed: int = 0) -> DataFrame:
    """Horizon KPIs of the seasonal naive backtest on clean and on noise-augmented volumes."""
    splits = model_splits(spark, root)
    noisy = A.add_noise(splits, k, scale, seed).withColumn("y", F.col("y_aug")).drop("y_aug")
    rows = []
    for variant, sp in (("clean", splits), ("noisy", noisy)):
        hist, _ = history_and_targets(sp)
        rows.append(E.horizon_kpis(seasonal_naive_backtest(sp), hist).select(F.lit(variant).alias("variant"), *KPI_COLUMNS))
    return rows[0].unionByName(rows[1])


# ----------------------------------------------------------------------------------------------
# Global linear, recursive and model-driven forecasts.


def _scaled_splits(splits: DataFrame) -> DataFrame:
    hist, _ = history_and_targets(splits)
    return X.apply_scale(splits, X.minmax_stats(hist), value="y", out="z")


def global_linear_coefficients(splits: DataFrame, n_inputs: int = 8, horizon: int = 4):
    """Fit the per-step coefficients on every 12-week run of scaled train weeks across all routes."""
    scaled = _scaled_splits(splits)
    examples = FC.lead_windows(scaled.filter(F.col("split") == "train"), n_inputs + horizon)
    return FC.fit_global_linear(examples, n_inputs, horizon)


def global_linear_backtest(splits: DataFrame, coefs, n_inputs: int = 8) -> DataFrame:
    """Predict each test week directly from the last ``n_inputs`` scaled history values of its route."""
    spark = splits.sparkSession
    hist, tgt = history_and_targets(splits)
    stats = X.minmax_stats(hist)
    arr = X.series_arrays(hist).filter(F.col("n") >= n_inputs).join(stats, "unique_id")
    inputs = F.transform(F.slice("vals", -n_inputs, n_inputs), lambda v: (v - F.col("lo")) / (F.col("hi") - F.col("lo")))
    arr = arr.select("unique_id", "lo", "hi", inputs.alias("inputs"))
    table = F.broadcast(FC.coefficient_table(spark, coefs))
    j = tgt.join(arr, "unique_id").join(table, "step")
    p = FC.apply_linear(F.col("inputs"), F.col("intercept"), F.col("weights"))
    yhat = F.greatest(F.lit(0.0), F.col("lo") + (F.col("hi") - F.col("lo")) * p)
    return j.select("unique_id", "ds", F.col("step").cast("int"), F.col("y").alias("y_true"), yhat.alias("yhat"))


def global_linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One linear model across all scaled route histories, predicting each test week directly."""
    splits = model_splits(spark, root)
    return global_linear_backtest(splits, global_linear_coefficients(splits))


def run_global_linear_forecast(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Fit, store the coefficient table per step, and write the backtest forecast."""
    splits = model_splits(spark, root)
    coefs = global_linear_coefficients(splits)
    write_table(FC.coefficient_table(spark, coefs).coalesce(1), os.path.join(out_dir, "coefficients"))
    path = os.path.join(out_dir, "global_linear_forecast")
    write_table(global_linear_backtest(splits, coefs), path, order_by=["unique_id", "ds"])
    return spark.read.parquet(path)


def recursive_backtest(splits: DataFrame, coefs, n_inputs: int = 8, horizon: int = 4) -> DataFrame:
    """One-step model applied recursively, each prediction appended to the history in original units."""
    hist, tgt = history_and_targets(splits)
    b1 = coefs[0]
    arr = X.series_arrays(hist).filter(F.col("n") >= n_inputs)
    ext = FC.recursive_linear(F.col("vals"), float(b1[0]), [float(x) for x in b1[1:]], horizon)
    arr = arr.select("unique_id", "n", ext.alias("__ext"))
    j = tgt.join(arr, "unique_id")
    yhat = F.greatest(F.lit(0.0), F.element_at("__ext", (F.col("n") + F.col("step")).cast("int")))
    return j.select("unique_id", "ds", F.col("step").cast("int"), F.col("y").alias("y_true"), yhat.alias("yhat"))


def recursive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Test weeks forecast one step at a time with the global one-step model."""
    splits = model_splits(spark, root)
    return recursive_backtest(splits, global_linear_coefficients(splits))


FORECASTERS = ["seasonal_naive", "global_linear", "recursive"]


def forecasts_by_model(splits: DataFrame) -> DataFrame:
    """Test-week forecasts of all ``FORECASTERS`` on the routes that each of them covers."""
    coefs = global_linear_coefficients(splits)
    preds = [seasonal_naive_backtest(splits), global_linear_backtest(splits, coefs), recursive_backtest(splits, coefs)]
    preds = [p.select("unique_id", "ds", "y_true", "yhat", F.lit(m).alias("model")) for p, m in zip(preds, FORECASTERS, strict=True)]
    allp = preds[0].unionByName(preds[1]).unionByName(preds[2])
    common = allp.groupBy("unique_id").agg(F.count_distinct("model").alias("__m")).filter(F.col("__m") == len(FORECASTERS))
    return allp.join(common.select("unique_id"), "unique_id", "left_semi")


def compare_route_forecasters(spark: SparkSession, root: str) -> DataFrame:
    """Horizon KPIs of seasonal naive, global linear and recursive forecasts on their common routes."""
    splits = model_splits(spark, root)
    hist, _ = history_and_targets(splits)
    hist_m = hist.withColumn("model", F.explode(F.array(*map(F.lit, FORECASTERS))))
    return E.horizon_kpis(forecasts_by_model(splits), hist_m, by=["model"]).select("model", *KPI_COLUMNS)


def select_route_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """The forecaster with the least validation error per route, and its error on the test weeks."""
    return choose_forecaster(model_splits(spark, root))


def choose_forecaster(splits: DataFrame) -> DataFrame:
    """Choose per route by the mean absolute error on the validation weeks; near ties go to the simpler forecaster.

    The choice sees the train weeks alone: the models are fitted and scaled on them as if the validation weeks were
    the test. Returns ``unique_id, chosen, val_mae, test_mae, naive_test_mae``.
    """
    def errors(part: DataFrame, name: str) -> DataFrame:
        off = F.abs(F.col("y_true") - F.col("yhat"))
        return forecasts_by_model(part).groupBy("unique_id").agg(
            F.array(*[F.avg(F.when(F.col("model") == m, off)) for m in FORECASTERS]).alias(name))

    rehearsal = splits.where("split <> 'test'").withColumn("split", F.when(F.col("split") == "val", "test").otherwise(F.col("split")))
    j = errors(rehearsal, "val").join(errors(splits, "test"), "unique_id")
    limit = F.array_min("val") * (1 + 1e-9)
    best = F.array_position(F.transform("val", lambda v: v <= limit), True).cast("int")
    j = j.withColumn("best", best)
    return j.select("unique_id", F.element_at(F.array(*map(F.lit, FORECASTERS)), F.col("best")).alias("chosen"),
                    F.element_at("val", F.col("best")).alias("val_mae"), F.element_at("test", F.col("best")).alias("test_mae"),
                    F.element_at("test", F.lit(1)).alias("naive_test_mae"))


def model_backtest(spark: SparkSession, root: str, store: str | None = None, scaler: str = "min_max") -> DataFrame:
    """Test weeks forecast by the model stored at ``store`` from scaled histories with calendar features.

    See ``forecast.forecast_stored`` for models. Without a ``store`` a closed-form stand-in, the mean of the last seasonal
    cycles, is stored in the shared checkpoint folder first.
    """
    return stored_model_backtest(model_splits(spark, root), store, scaler)


def stored_model_backtest(splits: DataFrame, store: str | None = None, scaler: str = "min_max") -> DataFrame:
    """``model_backtest`` of given splits."""
    if store is None:
        store = f"{checkpoint_dir(splits.sparkSession)}/model-{uuid4().hex}"
        FC.save_model(splits.sparkSession, FC.seasonal_mean_model(), store)
    hist, tgt = history_and_targets(splits)
    pred = FC.forecast_stored(hist, tgt, store, scaler=scaler)
    return pred.join(tgt.select("unique_id", "ds", F.col("y").alias("y_true")), ["unique_id", "ds"]).select("unique_id", "ds", "step", "y_true", "yhat")


def model_backtest_kpis(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Horizon KPIs of a stored model on the route backtest."""
    splits = model_splits(spark, root)
    return E.horizon_kpis(stored_model_backtest(splits, store), history_and_targets(splits)[0]).select(*KPI_COLUMNS)


def dropout_ensemble(spark: SparkSession, root: str, members: int = 4, max_drop: float = 0.4,
                     combine: str = "mean", seed: int = 0, season: int = 4) -> DataFrame:
    """Ensemble of seasonal naive members, member ``i`` dropping a growing share of random history weeks."""
    splits = model_splits(spark, root)
    hist, tgt = history_and_targets(splits)
    thinned = FC.thinned_histories(hist, members, max_drop, seed)
    tgt_m = tgt.withColumn("member", F.explode(F.sequence(F.lit(0), F.lit(members - 1))))
    pred = FC.seasonal_naive(thinned, tgt_m, season=season, keys=["unique_id", "member"])
    comb = FC.combine_members(pred, ["unique_id"], combine)
    return comb.join(tgt.select("unique_id", "ds", F.col("y").alias("y_true")), ["unique_id", "ds"]).select(
        "unique_id", "ds", F.col("step").cast("int"), "y_true", "yhat", "members")


def sample_path_quantiles(spark: SparkSession, root: str, n_paths: int = 20, q: float = 0.5, seed: int = 0) -> DataFrame:
    """Median per step of sampled forecast paths.

    Path ``p`` adds to the seasonal naive forecast a historical seasonal
    residual of the route drawn by keyed index; the paths are then reduced
    to the interpolated ``q`` quantile per route and step.
    """
    splits = model_splits(spark, root)
    hist, tgt = history_and_targets(splits)
    base = seasonal_naive_backtest(splits)
    arr = X.series_arrays(hist).filter(F.col("n") > 4)
    resid = F.transform(F.sequence(F.lit(5), F.col("n")), lambda i: F.element_at("vals", i) - F.element_at("vals", i - 4))
    arr = arr.select("unique_id", resid.alias("__res"))
    paths = base.join(arr, "unique_id").withColumn("path", F.explode(F.sequence(F.lit(1), F.lit(n_paths))))
    u = keyed_uniform(seed, "path", F.col("unique_id"), F.col("path"), F.col("step"))
    idx = (F.floor(u * F.size("__res")) + 1).cast("int")
    value = F.greatest(F.lit(0.0), F.col("yhat") + F.element_at("__res", idx))
    samples = paths.select("unique_id", "ds", "step", "path", value.alias("value"))
    out = FC.sample_quantiles(samples, q)
    return out.select("unique_id", "ds", F.col("step").cast("int"), "yhat", "n_paths")
