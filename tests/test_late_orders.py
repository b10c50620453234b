"""Risks of open orders: which orders are open, what they may depend on, and how good they are."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandflow.operators.lateness import late_risk
from demandflow.plans import marketplace as M
from demandflow.plans import orders as O

NOW = pd.Timestamp("2018-08-27")
LATER = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]


def open_orders(root):
    """Open orders with the earliest of their times, later ones included."""
    p = pd.read_parquet(os.path.join(root, "purchases.parquet"))
    p["order_id"] = p["order_id"].str.strip().str.lower().replace({"": None, "none": None, "nan": None})
    p = p[p.order_status.isin(["delivered", "shipped", "invoiced", "processing", "approved"]) & (p.order_purchase_timestamp < NOW)]
    p = p.groupby("order_id")[["order_delivered_customer_date", "order_estimated_delivery_date"]].min()
    p.columns = ["delivered", "promised"]
    return p[~(p.delivered < NOW)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_open_orders_routes_and_quality(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got, want = O.late_order_risks(spark, root).toPandas().set_index("order_id"), open_orders(root)
    assert got.index.is_unique and set(got.index) == set(want.index)
    want = want.loc[got.index]
    assert (got.promised == want.promised).all() and got.p_late.between(0, 1).all() and (got.p_late[got.promised < NOW] == 1).all()
    routes = defaultdict(set)
    for r in M.line_facts(spark, root).select("order_id", "origin", "destination").distinct().collect():
        routes[r.order_id].add(f"{r.origin}_{r.destination}")
    assert all(list(r) == sorted(routes[i]) for i, r in got.routes.items())

    known = (want.promised >= NOW) & want.delivered.notna()
    late, p = (want.delivered > want.promised)[known].to_numpy(), got.p_late[known].clip(0.001, 0.999).to_numpy()
    if late.sum() >= 5 and len(late) >= 50:
        def loss(q):
            return -np.mean(np.where(late, np.log(q), np.log(1 - q)))
        assert loss(p) <= 0.8 * loss(np.full(len(late), late.mean()))


def test_later_times_change_nothing(spark, sf001, out_dir):
    for name in ["order_lines", "shoppers", "merchants", "purchases"]:
        t = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "purchases":
            t = t.withColumns({c: F.when(F.col(c) < F.lit(str(NOW)).cast("timestamp_ntz"), F.col(c)) for c in LATER})
        t.write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    a, b = (O.late_order_risks(spark, root).toPandas().set_index("order_id").sort_index() for root in (sf001, out_dir))
    assert (a.index == b.index).all() and np.allclose(a.p_late, b.p_late, rtol=0, atol=1e-9)


def test_orders_without_any_history(spark):
    # Made-up orders: one in time, one overdue, none delivered.
    rows = spark.sql("""select * from values ('a', timestamp_ntz'2018-08-20 10:00:00', timestamp_ntz'2018-09-10'),
        ('b', timestamp_ntz'2018-08-01 10:00:00', timestamp_ntz'2018-08-20') t(id, bought, promised)""")
    rows = rows.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("shipped", "delivered")})
    now = F.lit(str(NOW)).cast("timestamp_ntz")
    risk = {r.id: r.p_late for r in late_risk(rows, now).collect()}
    assert 0 < risk["a"] < 1 and risk["b"] == 1
    assert late_risk(rows.limit(0), now).count() == 0
