"""Stored models over packed series, and the choice of a forecaster per route."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from demandflow.operators import forecast as FC
from demandflow.plans import benchmark as B
from demandflow.plans import marketplace as M
from demandflow.plans import routes as R

SEASONS = {"h": 24, "D": 7, "W": 1, "M": 12, "Q": 4}


def smoothed(values):
    level = values[0]
    for v in values[1:]:
        level = 0.3 * v + 0.7 * level
    return level


def test_stored_model_scores_match_plain_loops(spark, odd):
    want = defaultdict(list)
    for r in pd.read_parquet(os.path.join(odd, "series_packs.parquet")).drop_duplicates("series_id").to_dict("records"):
        window = np.asarray(r["target"], float)[-88:]
        if len(window) < 88 or np.isnan(window).any():
            continue
        hist, actual, forecasts = window[:64], window[64:], []
        for i, drop in enumerate((0, 8, 17, 25)):
            drawn = sorted(range(64), key=lambda p: hashlib.md5(f"0:drop:{r['series_id']}:{i}:{p}".encode()).hexdigest())
            left = hist[sorted(drawn[drop:])]
            forecasts.append(smoothed(np.concatenate([np.full(drop, left.min()), left])))
        off, season = np.abs(actual - np.mean(forecasts)), SEASONS[r["freq"]]
        scale, size = np.abs(hist[season:] - hist[:-season]).mean(), np.abs(actual) + abs(np.mean(forecasts))
        want[r["dataset"]].append((off.mean() / scale if scale >= 1e-10 else np.nan, off.mean(), np.sqrt((off**2).mean()),
                                   np.where(size == 0, 0, off / np.where(size == 0, 1, size)).mean()))
    got = {r.dataset: r for r in B.score_stored_model(spark, odd).collect()}
    assert want and got.keys() == want.keys()
    for dataset, rows in want.items():
        r = got[dataset]
        assert r.n_series == len(rows)
        assert np.allclose([r.mase if r.mase is not None else np.nan, r.mae, r.rmse, r.smape], np.nanmean(rows, axis=0), equal_nan=True)


def test_any_stored_model_is_loaded_once_per_task(spark, out_dir):
    class Counted:
        """Forecasts how often it was called since it was loaded."""
        calls = 0

        def __call__(self, histories, horizon):
            self.calls += 1
            return np.full((len(histories), horizon), self.calls, float)

    FC.save_model(spark, Counted(), f"{out_dir}/model")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        series = spark.range(0, 50, 1, 1).withColumn("inputs", F.array(F.array(F.lit(1.0), F.lit(2.0))))
        calls = [r.yhat[0] for r in FC.forecast_arrays(series, f"{out_dir}/model", 3).orderBy("id").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert calls == [float(1 + i // 10) for i in range(50)]


def test_choice_ignores_the_test_weeks(spark, odd):
    splits = M.model_splits(spark, odd)
    chosen = {r.unique_id: r for r in R.choose_forecaster(splits).collect()}
    other = splits.withColumn("y", F.when(F.col("split") == "test", F.col("y") * 7 + 3).otherwise(F.col("y")))
    again = {r.unique_id: r for r in R.choose_forecaster(other).collect()}
    assert chosen and chosen.keys() == again.keys()
    assert all((r.chosen, r.val_mae) == (again[k].chosen, again[k].val_mae) for k, r in chosen.items())
    assert any(r.test_mae != again[k].test_mae for k, r in chosen.items())
    naive = R.seasonal_naive_backtest(splits).groupBy("unique_id").agg(F.avg(F.abs(F.col("y_true") - F.col("yhat"))).alias("e"))
    assert all(abs(chosen[r.unique_id].naive_test_mae - r.e) < 1e-12 for r in naive.collect() if r.unique_id in chosen)
