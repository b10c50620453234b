"""Wide random spikes, and the calendar that a step-by-step model sees."""

from datetime import date, timedelta

import numpy as np

from demandflow.operators.augment import add_spikes
from demandflow.operators.forecast import forecast_recursive


def test_random_spikes_keep_their_full_width(spark):
    rows = [("a", date(2020, 1, 1) + timedelta(days=k), 1.0) for k in range(600)]
    panel = spark.createDataFrame(rows, "unique_id string, ds date, y double")
    got = {round(abs(r.spike), 6) for r in add_spikes(panel, "random", period=40, width=6).collect()}
    assert got == {0.0} | {round(2 - d / 7, 6) for d in range(7)}


def test_calendar_grows_with_the_history(spark):
    def model(values, history_calendar, target_calendar):
        assert len(values) == len(history_calendar) and len(target_calendar) == 1
        assert target_calendar["day"][0] == history_calendar["day"].iloc[-1] + 1
        return np.array([1.0])

    rows = [("a", date(2020, 1, k), None if k == 2 else float(k)) for k in range(1, 8)]
    panel = spark.createDataFrame(rows, "unique_id string, ds date, y double")
    got = forecast_recursive(panel.where("day(ds) < 5"), panel.where("day(ds) >= 5").select("unique_id", "ds"), model).collect()
    assert sorted(r.step for r in got) == [1, 2, 3] and all(r.yhat >= 4 for r in got)
