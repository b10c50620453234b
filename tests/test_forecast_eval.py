"""Forecasters and scores on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from demandflow.operators import evaluate as E
from demandflow.operators import forecast as FC


def weekly(spark, values, sid="a", start=dt.date(2018, 1, 1)):
    rows = [(sid, start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "unique_id string, ds date, y double")


def targets(spark, sid, n, after):
    rows = [(sid, after + dt.timedelta(days=7 * (i + 1)), i + 1) for i in range(n)]
    return spark.createDataFrame(rows, "unique_id string, ds date, step int")


def test_seasonal_naive_hand_cases(spark):
    h = weekly(spark, [1, 2, 3, 4, 5, 6], "a").unionByName(weekly(spark, [7, 9], "b"))
    t = targets(spark, "a", 6, dt.date(2018, 3, 1)).unionByName(targets(spark, "b", 3, dt.date(2018, 3, 1)))
    got = {(r.unique_id, r.step): r.yhat for r in FC.seasonal_naive(h, t, 4).collect()}
    assert [got[("a", k)] for k in range(1, 7)] == [3, 4, 5, 6, 3, 4]
    assert [got[("b", k)] for k in range(1, 4)] == [9, 9, 9]


def test_future_index_dates(spark):
    h = weekly(spark, [1], start=dt.date(2018, 8, 20))
    assert FC.future_index(h, 1).first().ds == dt.date(2018, 8, 27)
    assert FC.future_index(h, 1, anchor="sunday").first().ds == dt.date(2018, 9, 2)


def test_dropout_counts():
    assert FC.drop_counts(10, 4, 0.4) == [0, 1, 2, 4]


def test_thinned_histories_drop_counts(spark):
    h = weekly(spark, list(range(10)))
    got = {r.member: r["count"] for r in FC.thinned_histories(h, 4, 0.4, seed=1).groupBy("member").count().collect()}
    assert got == {0: 10, 1: 9, 2: 8, 3: 6}


def test_block_totals_and_mase(spark):
    h = weekly(spark, range(1, 10))
    blocks = sorted((r.block, r.total) for r in E.block_totals(h).collect())
    assert blocks == [(1, 30.0), (2, 14.0)]
    pred = spark.createDataFrame([("a", 40.0, 32.0)], "unique_id string, y_true double, yhat double")
    k = E.horizon_kpis(pred, h).first()
    assert k.mase == 0.5


def test_horizon_kpis_hand_case(spark):
    pred = spark.createDataFrame([("a", 10.0, 8.0), ("b", 0.0, 2.0)], "unique_id string, y_true double, yhat double")
    hist = weekly(spark, [1.0], "a")
    k = E.horizon_kpis(pred, hist).first()
    assert (k.mae_pct, k.rmse_pct, k.smape, k.smape_nonzero, k.zero_pct) == (40.0, 40.0, 111.1111, 22.2222, 50.0)
    assert k.n == 2 and k.n_nonzero == 1 and k.mase is None


def test_rank_ties_share_lowest(spark):
    v = spark.createDataFrame([("d", "m1", 1.0), ("d", "m2", 1.0), ("d", "m3", 2.0)], "dataset string, model string, mase double")
    got = {r.model: r.mean_rank for r in E.rank_models(v).collect()}
    assert got == {"m1": 1.0, "m2": 1.0, "m3": 3.0}


def test_global_linear_matches_lstsq(spark):
    rng = np.random.default_rng(0)
    rows = []
    for sid in range(5):
        vals = rng.uniform(0, 1, 40)
        rows += [(f"s{sid}", dt.date(2018, 1, 1) + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "unique_id string, ds date, z double")
    ex = FC.lead_windows(df, 12)
    coefs = FC.fit_global_linear(ex, 8, 4)
    mat = np.array([[r[f"v{j}"] for j in range(12)] for r in ex.collect()])
    x = np.hstack([np.ones((len(mat), 1)), mat[:, :8]])
    for k in range(4):
        want = np.linalg.lstsq(x, mat[:, 8 + k], rcond=None)[0]
        assert np.allclose(coefs[k], want, atol=1e-8)


def test_recursive_linear_matches_loop(spark):
    w = [0.1, -0.2, 0.05, 0.3, 0.0, 0.1, 0.2, 0.4]
    hist = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0]
    df = spark.createDataFrame([(hist,)], "h array<double>")
    got = df.select(FC.recursive_linear(F.col("h"), 0.05, w, 4).alias("e")).first().e
    h = list(hist)
    for _ in range(4):
        lo, hi = min(h) - 1e-3, max(h) + 1e-3
        z = [(v - lo) / (hi - lo) for v in h[-8:]]
        p = 0.05 + sum(a * b for a, b in zip(w, z))
        h.append(lo + (hi - lo) * p)
    assert np.allclose(got, h)


def test_forecast_with_caller_model(spark):
    h = weekly(spark, [1, 2, 3, 4, 5, 6, 7, 8])
    t = targets(spark, "a", 3, dt.date(2018, 2, 19)).drop("step")

    def last_value(z, hist_cal, target_cal):
        assert list(hist_cal.columns) == ["year", "month", "day", "weekday", "day_of_year"]
        return np.repeat(z[-1], len(target_cal))

    got = sorted((r.step, r.yhat) for r in FC.forecast_with(h, t, last_value).collect())
    assert [s for s, _ in got] == [1, 2, 3] and all(abs(v - 8.0) < 1e-9 for _, v in got)


def test_sample_quantiles_interpolate(spark):
    rows = [("a", dt.date(2018, 1, 1), 1, float(v)) for v in range(20)]
    s = spark.createDataFrame(rows, "unique_id string, ds date, step int, value double")
    assert FC.sample_quantiles(s, 0.5).first().yhat == float(np.quantile(np.arange(20.0), 0.5))


def test_recursive_with_caller_model_matches_linear_recursion(spark):
    w = [0.1, -0.2, 0.05, 0.3, 0.0, 0.1, 0.2, 0.4]
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0]
    h = weekly(spark, vals)
    t = targets(spark, "a", 4, dt.date(2018, 3, 5)).drop("step")

    def one_step(z, hist_cal, target_cal):
        return np.array([0.05 + float(np.dot(w, z[-8:]))])

    got = [r.yhat for r in FC.forecast_recursive(h, t, one_step, floor=None).orderBy("step").collect()]
    arr = spark.createDataFrame([(vals,)], "h array<double>")
    want = arr.select(FC.recursive_linear(F.col("h"), 0.05, w, 4).alias("e")).first().e[len(vals):]
    assert np.allclose(got, want)


def test_series_metrics_long_form(spark):
    hist = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate([1, 3, 2, 5, 4])],
                                 "unique_id string, pos int, y double")
    pred = spark.createDataFrame([("a", 4.0, 6.0), ("a", 2.0, 2.0)], "unique_id string, y_true double, yhat double")
    r = E.series_metrics(pred, hist, ["unique_id"], season=2).first()
    scale = np.mean([abs(2 - 1), abs(5 - 3), abs(4 - 2)])
    assert abs(r.mae - 1.0) < 1e-12 and abs(r.mase - 1.0 / scale) < 1e-12
    assert abs(r.rmse - np.sqrt(2.0)) < 1e-12 and abs(r.smape - (2 / 10) / 2) < 1e-12


def test_score_long_melts_matrix(spark):
    m = spark.createDataFrame([("d", "m", 64, 8, 1, 1.0, 2.0, 3.0, 0.4)],
                              "dataset string, model string, context int, horizon int, runs bigint, mase double, "
                              "mae double, rmse double, smape double")
    got = {r.metric: r.value for r in E.score_long(m).collect()}
    assert got == {"mase": 1.0, "mae": 2.0, "rmse": 3.0, "smape": 0.4}


def test_combine_members_mean_and_median(spark):
    rows = [("a", dt.date(2018, 1, 1), 1, m, float(v)) for m, v in enumerate([1, 2, 10, 3])]
    pred = spark.createDataFrame(rows, "unique_id string, ds date, step int, member int, yhat double")
    assert FC.combine_members(pred, ["unique_id"], "mean").first().yhat == 4.0
    assert FC.combine_members(pred, ["unique_id"], "median").first().yhat == 2.5


def test_score_matrix_fill_and_summary_subset(spark):
    rows = [(1, "m1", "d1", "64_8", 1.0, 1.0, 1.0, 0.1), (2, "m2", "d1", "64_8", 2.0, 1.0, 1.0, 0.1),
            (3, "m1", "d2", "64_8_2", 3.0, 1.0, 1.0, 0.1), (4, "m1", "d2", "bad", 9.0, 1.0, 1.0, 0.1)]
    s = spark.createDataFrame(rows, "run_id bigint, model string, dataset string, setting string, mase double, "
                                    "mae double, rmse double, smape double")
    kept = {(r.dataset, r.model) for r in E.score_matrix(s).collect()}
    assert kept == {("d1", "m1"), ("d1", "m2")}
    filled = {(r.dataset, r.model): r.mase for r in E.score_matrix(s, fill=0.99).collect()}
    assert filled == {("d1", "m1"): 1.0, ("d1", "m2"): 2.0, ("d2", "m1"): 3.0, ("d2", "m2"): 0.99}
    summ = E.score_summary(E.score_matrix(s, fill=0.99), ["model"], datasets=["d2"]).collect()
    assert {r.model: r.mean for r in summ} == {"m1": 3.0, "m2": 0.99}
