"""Jobs over packed benchmark series and stored model scores.

Series jobs read ``series_packs`` (one row per series, copies share an id);
score jobs read ``model_scores`` (one row per stored evaluation run).
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.functions.time import calendar_columns
from demandflow.operators import evaluate as E
from demandflow.operators import forecast as FC
from demandflow.operators import series as S
from demandflow.sources.tables import checkpoint_dir, list_folder, materialize, read_table

GRID_CONTEXTS = [64, 128, 256, 512]
GRID_HORIZONS = [8, 24, 48]
GRID_SCHEMA = ("dataset string, context int, horizon int, n_series bigint, mase double, mae double, "
               "rmse double, smape double")


def packs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct packed series."""
    return S.distinct_series(read_table(spark, root, "series_packs"))


def unpacked_series(spark: SparkSession, root: str) -> DataFrame:
    """Long panel ``(series_id, dataset, item_id, pos, ds, y)`` of every benchmark value."""
    return S.unpack_series(packs(spark, root))


def tail_windows(spark: SparkSession, root: str, n: int = 560) -> DataFrame:
    """Last ``n`` values of every series as ``(series_id, dataset, pos, ds, y)``."""
    return S.tail_values(packs(spark, root), n).select("series_id", "dataset", "pos", "ds", "y")


def holdout_windows(spark: SparkSession, root: str, horizon: int = 24, context: int = 512,
                    eval_steps: int = 24) -> DataFrame:
    """Targets, scored steps and history window of every series longer than the horizon."""
    return S.holdout_windows(packs(spark, root), horizon, context, eval_steps).select(
        "series_id", "ds", "y", "role", "step", "scored")


def seasonal_naive_forecast(spark: SparkSession, root: str, horizon: int = 24, context: int = 512) -> DataFrame:
    """Seasonal naive forecast (season by frequency) of each series' holdout horizon.

    The forecast is one array expression per packed row; the targets are then
    exploded with their timestamps.
    """
    p = packs(spark, root).filter(F.size("target") > horizon)
    p = S.window_arrays(p, horizon, context).withColumn("__season", S.season_of(F.col("freq")))
    p = p.withColumn("__fc", S.seasonal_naive_arrays(F.col("hist"), F.lit(horizon), F.col("__season")))
    p = p.filter(F.col("__fc").isNotNull())
    ex = p.select("series_id", "dataset", "start", "freq", F.size("target").alias("__n"),
                  F.posexplode(F.arrays_zip(F.col("tgt").alias("y_true"), F.col("__fc").alias("yhat"))).alias("__i", "__v"))
    pos = F.col("__n") - horizon + F.col("__i")
    return ex.select(
        "series_id", "dataset", (F.col("__i") + 1).cast("int").alias("step"),
        S.time_at(F.col("start"), F.col("freq"), pos).alias("ds"),
        F.col("__v.y_true").alias("y_true"), F.col("__v.yhat").alias("yhat"),
    )


def pooled_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, MAE, MAPE and signed-denominator sMAPE over all seasonal naive points per dataset."""
    return E.pooled_metrics(seasonal_naive_forecast(spark, root), ["dataset"]).select(
        "dataset", "n_points", "mse", "mae", "mape", "smape")


def backtest_grid(spark: SparkSession, root: str, contexts: list[int] | None = None,
                  horizons: list[int] | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Seasonal naive scores per dataset for every (context, horizon) cell of the grid.

    Each series row is repeated once per grid cell (a fixed, small grid) and
    scored with array expressions; one aggregation per (dataset, context,
    horizon) averages the defined per-series values. Cells that ``stored`` already
    holds for a dataset are left out before anything is scored.
    """
    contexts, horizons = contexts or GRID_CONTEXTS, horizons or GRID_HORIZONS
    cells = F.array(*[F.struct(F.lit(c).alias("context"), F.lit(h).alias("horizon"))
                      for c in contexts for h in horizons])
    p = packs(spark, root).withColumn("__cell", F.explode(cells))
    p = p.select("*", "__cell.context", "__cell.horizon").drop("__cell")
    if stored is not None:
        p = p.join(F.broadcast(stored.select("dataset", "context", "horizon").distinct()), ["dataset", "context", "horizon"], "left_anti")
    p = p.filter(F.size("target") > F.col("horizon"))
    p = S.window_arrays(p, F.col("horizon"), F.col("context"))
    p = p.filter(~F.exists("hist", lambda x: x.isNull()) & ~F.exists("tgt", lambda x: x.isNull()))
    s = S.season_of(F.col("freq"))
    p = p.withColumn("__season", s).withColumn(
        "__fc", S.seasonal_naive_arrays(F.col("hist"), F.col("horizon"), F.col("__season")))
    p = p.filter(F.col("__fc").isNotNull())
    err = S.array_errors(F.col("tgt"), F.col("__fc"))
    scale = S.naive_scale_array(F.col("hist"), F.col("__season"))
    p = p.withColumns({**err, "__scale": scale})
    p = p.withColumn("mase", F.when(F.col("__scale") >= 1e-10, F.col("mae") / F.col("__scale")))
    return p.groupBy("dataset", "context", "horizon").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg("mase").alias("mase"), F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"),
        F.avg("smape").alias("smape"),
    ).select("dataset", F.col("context").cast("int"), F.col("horizon").cast("int"), "n_series",
             "mase", "mae", "rmse", "smape")


def run_resume_sweep(spark: SparkSession, root: str, store: str, contexts: list[int] | None = None,
                     horizons: list[int] | None = None) -> DataFrame:
    """Extend the stored score table at ``store`` with every grid key it lacks; return the final table.

    Work goes one context at a time: each chunk computes only keys missing from
    the store and appends them, so after a stop the next run resumes from the
    last appended chunk without repeating a key.
    """
    contexts, horizons = contexts or GRID_CONTEXTS, horizons or GRID_HORIZONS
    for c in contexts:
        fresh = materialize(backtest_grid(spark, root, [c], horizons, _stored_scores(spark, store)))
        if not fresh.isEmpty():
            fresh.write.mode("append").parquet(store)
    return _stored_scores(spark, store)


def _stored_scores(spark: SparkSession, store: str) -> DataFrame:
    if any(f.endswith(".parquet") for f in list_folder(spark, store)):
        return spark.read.schema(GRID_SCHEMA).parquet(store)
    return spark.createDataFrame([], GRID_SCHEMA)


def resumed_sweep(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The score table at ``store``, completed; by default a new table in the shared checkpoint folder."""
    return run_resume_sweep(spark, root, store or f"{checkpoint_dir(spark)}/sweep-{uuid4().hex}")


def score_stored_model(spark: SparkSession, root: str, store: str | None = None, context: int = 64, horizon: int = 24,
                       members: int = 4, max_drop: float = 0.4) -> DataFrame:
    """Scores per dataset of the model stored at ``store``, as an ensemble over thinned and padded histories.

    Series with less than the whole context, or a missing value in the window, are skipped. Without a ``store``
    exponential smoothing is stored in the shared checkpoint folder first. See ``forecast.forecast_arrays`` for models.
    """
    if store is None:
        store = f"{checkpoint_dir(spark)}/model-{uuid4().hex}"
        FC.save_model(spark, FC.exponential_smoothing(), store)
    p = S.window_arrays(packs(spark, root).where(F.size("target") >= context + horizon), horizon, context)
    p = p.where(~F.exists("hist", lambda x: x.isNull()) & ~F.exists("tgt", lambda x: x.isNull()))
    inputs = FC.thinned_arrays(F.col("hist"), F.col("series_id"), context, FC.drop_counts(context, members, max_drop))
    p = p.select("dataset", "tgt", S.naive_scale_array(F.col("hist"), S.season_of(F.col("freq"))).alias("scale"), inputs.alias("inputs"))
    p = FC.forecast_arrays(p, store, horizon).withColumns(S.array_errors(F.col("tgt"), F.col("yhat")))
    p = p.withColumn("mase", F.when(F.col("scale") >= 1e-10, F.col("mae") / F.col("scale")))
    return p.groupBy("dataset").agg(F.count("*").alias("n_series"), *[F.avg(m).alias(m) for m in ("mase", "mae", "rmse", "smape")])


def robust_scaled_windows(spark: SparkSession, root: str, horizon: int = 24, context: int = 512,
                          eps: float = 1e-3, clamp: float | None = None) -> DataFrame:
    """Holdout window rows scaled by the lower-middle median and IQR of the series' history.

    Missing values scale to 0; ``clamp`` optionally bounds scaled values symmetrically.
    """
    p = packs(spark, root).filter(F.size("target") > horizon)
    p = S.window_arrays(p, horizon, context)
    st = S.robust_stats(F.col("hist"), eps)
    stats = p.select("series_id", *[v.alias(k) for k, v in st.items()]).filter(F.col("n_valid") > 0)
    win = S.holdout_windows(p.drop("hist", "tgt"), horizon, context)
    j = win.join(stats, "series_id")
    y_scaled = F.when(F.col("y").isNull(), F.lit(0.0)).otherwise(
        S.clamp((F.col("y") - F.col("center")) / F.col("scale"), clamp))
    return j.select("series_id", "step", "y", y_scaled.alias("y_scaled"), "center", "scale")


def calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields of every unpacked benchmark value, hour and minute included."""
    u = unpacked_series(spark, root)
    cols = calendar_columns(F.col("ds"), sub_day=True)
    return u.select("series_id", "pos", "ds", *[c.alias(n) for n, c in cols.items()])


# ----------------------------------------------------------------------------------------------
# Stored model scores.


def scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def score_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean scores per (dataset, model, context, horizon) on datasets complete for their cell."""
    return E.score_matrix(scores(spark, root))


def compare_to_baseline(spark: SparkSession, root: str, baseline: str = "seasonal_naive") -> DataFrame:
    """Each model's mean MASE against the baseline per (dataset, context, horizon), with a verdict."""
    return E.compare_models(E.mean_scores(scores(spark, root)), baseline)


def mase_summary(spark: SparkSession, root: str, horizon: int = 24) -> DataFrame:
    """Per (model, context) at one horizon: count, mean, deviation and quartiles of kept MASE means."""
    m = E.score_matrix(scores(spark, root)).filter(F.col("horizon") == horizon)
    return E.score_summary(m, ["model", "context"]).select(
        "model", "context", "n_datasets", "mean", "std", "q1", "median", "q3")


def model_ranks(spark: SparkSession, root: str, context: int = 512, horizon: int = 24) -> DataFrame:
    """Mean MASE rank per model over kept datasets of one cell and the Nemenyi critical difference."""
    m = E.score_matrix(scores(spark, root)).filter((F.col("context") == context) & (F.col("horizon") == horizon))
    return E.rank_models(m)
