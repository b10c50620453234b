"""Weekly route panel and model splits against DuckDB reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandflow.operators import panel as P
from demandflow.plans import marketplace as M
from demandflow.plans.sql import load
from oracle_check import duck, rows_of, same_rows

PANEL_TABLES = ["purchases", "order_lines", "shoppers", "merchants", "products"]


def test_weekly_panel_matches_sql(spark, sf001):
    got = rows_of(M.weekly_route_panel(spark, sf001))
    want = duck(sf001, load("weekly_route_panel"), PANEL_TABLES)
    assert len(got) == len(want) > 0
    assert same_rows(got, want)


def test_weekly_panel_on_odd_rows(spark, odd):
    got = rows_of(M.weekly_route_panel(spark, odd))
    want = duck(odd, load("weekly_route_panel"), PANEL_TABLES)
    assert same_rows(got, want)


def test_model_splits_match_sql(spark, sf001):
    got = rows_of(M.model_splits(spark, sf001))
    want = duck(sf001, load("model_splits"), PANEL_TABLES)
    assert len(got) == len(want) > 0
    assert same_rows(got, want)


def test_activity_and_gap_fill_hand_case(spark):
    # Rows in weeks 1 and 4 of one series; the global last week is week 6.
    w = [dt.date(2018, 1, 1) + dt.timedelta(days=7 * i) for i in range(6)]
    panel = spark.createDataFrame([("a", w[0], 1.0), ("a", w[3], 2.0), ("b", w[5], 0.0)], "unique_id string, ds date, y double")
    act = {r.unique_id: r for r in P.series_activity(panel).collect()}
    assert act["a"].span == 4 and act["a"].density == 0.5 and act["a"].n_active == 2
    end = P.global_last_date(panel)
    kept = act_df = P.series_activity(panel).filter(F.col("unique_id") == "a")
    filled = P.fill_gaps(panel, kept, end).orderBy("ds").collect()
    assert [r.y for r in filled] == [1.0, 0.0, 0.0, 2.0, 0.0, 0.0]
    assert act_df.count() == 1


def test_split_by_position_hand_case(spark):
    rows = []
    for sid, n in [("n1", 1), ("n2", 2), ("n4", 4), ("n6", 6)]:
        rows += [(sid, dt.date(2018, 1, 1) + dt.timedelta(days=7 * i), float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, "unique_id string, ds date, y double")
    got = P.split_by_position(df, 2, 2).groupBy("unique_id").pivot("split", ["train", "val", "test"]).count().na.fill(0)
    counts = {r.unique_id: (r.train, r.val, r.test) for r in got.collect()}
    assert counts == {"n1": (1, 0, 0), "n2": (1, 1, 0), "n4": (1, 2, 1), "n6": (2, 2, 2)}


def test_product_volume_fallback_hand_case(spark):
    prods = spark.createDataFrame(
        [("p1", 10.0, 10.0, 10.0), ("p2", 10.0, 10.0, 30.0), ("p3", 0.0, 1.0, 1.0), ("p4", None, 1.0, 1.0)],
        "product_id string, product_length_cm double, product_width_cm double, product_height_cm double")
    got = {r.product_id: round(r.volume_cm3 / 1e6, 6) for r in P.product_volumes(prods).collect()}
    assert got == {"p1": 0.001, "p2": 0.003, "p3": 0.002, "p4": 0.002}


def test_routes_without_weeks_in_every_split_are_an_error(spark, sf001):
    with pytest.raises(ValueError, match="train, validation and test"):
        M.model_splits(spark, sf001, val_weeks=300)
    assert M.model_splits(spark, sf001, val_weeks=300, strict=False).count() == 0
