"""Stored models with scaling and calendars: one load per task, one call per length."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from demandflow.operators import forecast as FC

DAY = dt.date(2018, 1, 1)


@pytest.fixture
def panel(spark):
    rng = random.Random(1)
    rows = [(f"r{k:02}", DAY + dt.timedelta(weeks=w), None if rng.random() < 0.1 else round(rng.random() * 9, 3)) for k in range(30) for w in range(k % 3, 14)]
    rows += [("empty", DAY, None)]
    ahead = [(k, DAY + dt.timedelta(weeks=14 + w)) for k in {r[0] for r in rows} for w in range(2)]
    return spark.createDataFrame(rows, "unique_id string, ds date, y double"), spark.createDataFrame(ahead, "unique_id string, ds date")


def test_a_model_is_loaded_once_per_task_and_called_once_per_length(spark, panel, out_dir):
    class Counting:
        """Forecasts its own load and call, so that the rows tell how often it was loaded and called."""

        def __setstate__(self, state):
            self.load, self.calls = random.SystemRandom().random(), 0

        def __getstate__(self):
            return {"made for": "this test"}

        def __call__(self, z, past, ahead):
            self.calls += 1
            return np.tile([self.load, float(self.calls)], (len(z), 1))

    FC.save_model(spark, Counting(), f"{out_dir}/model")
    rows = FC.forecast_stored(*panel, f"{out_dir}/model", scaler="identity").collect()
    loads = {}
    for key in {r.unique_id for r in rows}:
        load, call = (r.yhat for r in sorted((r for r in rows if r.unique_id == key), key=lambda r: r.step))
        loads.setdefault(load, set()).add(call)
    assert len({r.unique_id for r in rows}) == 30 and len(loads) <= 8
    assert all(max(calls) <= 3 for calls in loads.values())  # three lengths of history


@pytest.mark.parametrize("scaler", ["min_max", "robust", "identity"])
def test_many_series_at_once_equal_one_at_a_time(spark, panel, out_dir, scaler):
    FC.save_model(spark, FC.seasonal_mean_model(), f"{out_dir}/model")
    got = {(r.unique_id, r.ds, r.step): r.yhat for r in FC.forecast_stored(*panel, f"{out_dir}/model", scaler=scaler).collect()}
    want = {(r.unique_id, r.ds, r.step): r.yhat for r in FC.forecast_with(*panel, FC.seasonal_mean_predictor(), scaler=scaler).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(v) for k, v in want.items())


def test_recursion_equals_one_series_at_a_time(spark, panel, out_dir):
    history = panel[0].where("y is not null")
    FC.save_model(spark, FC.seasonal_mean_model(), f"{out_dir}/model")
    got = {(r.unique_id, r.step): r.yhat for r in FC.forecast_stored(history, panel[1], f"{out_dir}/model", recursive=True).collect()}
    want = {(r.unique_id, r.step): r.yhat for r in FC.forecast_recursive(history, panel[1], FC.seasonal_mean_predictor()).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(v) for k, v in want.items())


def test_calendars_are_those_of_pandas():
    days = pd.date_range("2015-12-25", periods=800)
    fields = FC.calendar_fields((days - pd.Timestamp("1970-01-01")).days.to_numpy())
    assert fields.T.tolist() == [list(x) for x in (days.year, days.month, days.day, days.weekday + 1, days.dayofyear)]
