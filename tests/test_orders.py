"""Order statistics against plain pandas computations on the odd tables."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd

from demandflow.plans import orders as O


def clean(v):
    if not isinstance(v, str):
        return None
    s = v.strip().lower()
    return None if s in ("", "nan", "none") else s


def test_payment_mix_matches_pandas(spark, odd):
    got = {(r.ds, r.payment_type): r for r in O.order_payment_mix(spark, odd).collect()}
    o = pd.read_parquet(os.path.join(odd, "purchases.parquet"))
    o["order_id"] = o["order_id"].map(clean)
    o = o.dropna(subset=["order_id", "order_purchase_timestamp"])
    o = o[["order_id", "order_purchase_timestamp"]].drop_duplicates().groupby("order_id", as_index=False).min()
    p = pd.read_parquet(os.path.join(odd, "payments.parquet"))
    p["order_id"] = p["order_id"].map(clean)
    p = p.drop_duplicates().merge(o, on="order_id")
    ts = p["order_purchase_timestamp"]
    p["ds"] = (ts - pd.to_timedelta(ts.dt.weekday, unit="D")).dt.date
    g = p.groupby(["ds", "payment_type"]).agg(n=("order_id", "nunique"), v=("payment_value", "sum"),
                                                 i=("payment_installments", "mean")).reset_index()
    g["share"] = g["v"] / g.groupby("ds")["v"].transform("sum")
    assert len(g) == len(got)
    for r in g.itertuples():
        x = got[(r.ds, r.payment_type)]
        assert x.n_orders == r.n and abs(x.payment_value - r.v) < 1e-6 and abs(x.mean_installments - r.i) < 1e-9
        assert (x.value_share is None and not np.isfinite(r.share)) or abs(x.value_share - r.share) < 1e-9


def test_lead_times_are_percentiles_of_the_group(spark, sf001):
    rows = O.route_delivery_lead_times(spark, sf001).collect()
    assert rows and all(r.n_orders > 0 and 0 <= r.late_share <= 1 and r.median_days <= r.p90_days for r in rows)


def region(z):
    digits = re.fullmatch(r"\s*([0-9]+)(\.0)?\s*", z) if isinstance(z, str) else None
    return str(int(digits[1])).zfill(5)[:2] if digits else None


def regions(root, table, key, zip_column):
    """All regions of every cleaned id."""
    out = defaultdict(set)
    for r in pd.read_parquet(os.path.join(root, f"{table}.parquet")).to_dict("records"):
        if clean(r[key]) and region(r[zip_column]):
            out[clean(r[key])].add(region(r[zip_column]))
    return out


def table(root, name, *ids):
    rows = pd.read_parquet(os.path.join(root, f"{name}.parquet"))
    for c in ids:
        rows[c] = rows[c].map(clean)
    return rows


def test_every_order_line_is_accounted_for(spark, odd, out_dir):
    buyers = regions(odd, "shoppers", "customer_id", "customer_zip_code_prefix")
    sellers = regions(odd, "merchants", "seller_id", "seller_zip_code_prefix")
    passed = defaultdict(int)
    for o in table(odd, "purchases", "order_id", "customer_id").to_dict("records"):
        checks = [o["order_status"] in ("delivered", "shipped", "invoiced", "processing", "approved"),
                  o["order_purchase_timestamp"] < pd.Timestamp("2018-08-27"), bool(buyers.get(o["customer_id"]))]
        passed[o["order_id"]] = max(passed[o["order_id"]], 1 + (checks + [False]).index(False))
    want, seen = defaultdict(lambda: [0, 0.0, 0.0]), set()
    for r in pd.read_parquet(os.path.join(odd, "order_lines.parquet")).astype(object).to_dict("records"):
        row = tuple(str(v) for v in r.values())
        level = passed.get(clean(r["order_id"]), 0) if clean(r["order_id"]) else 0
        outcome = "repeat" if row in seen else O.LINE_OUTCOMES[level + (level == 4 and bool(sellers.get(clean(r["seller_id"]))))]
        seen.add(row)
        want[outcome] = [a + b for a, b in zip(want[outcome], (1, r["price"], r["freight_value"]), strict=True)]
    for got in (O.reconcile_order_lines(spark, odd), O.run_reconcile_order_lines(spark, odd, out_dir)):
        got = {r.outcome: [r.n_lines, r.price, r.freight] for r in got.collect()}
        assert got.keys() == want.keys() and all(np.allclose(got[k], want[k]) for k in want)
    lost = sum(v[0] for k, v in want.items() if k not in ("kept", "repeat"))
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == lost > 0


def test_review_scores_match_a_count_by_hand(spark, odd):
    buyers = regions(odd, "shoppers", "customer_id", "customer_zip_code_prefix")
    sellers = regions(odd, "merchants", "seller_id", "seller_zip_code_prefix")
    origins, reviews, want = defaultdict(set), defaultdict(list), defaultdict(lambda: [0, 0, 0, set()])
    for r in table(odd, "order_lines", "order_id", "seller_id").to_dict("records"):
        origins[r["order_id"]] |= sellers.get(r["seller_id"], set())
    for i, r in enumerate(table(odd, "reviews", "order_id", "review_id").drop_duplicates().dropna(subset=["review_score"]).to_dict("records")):
        reviews[r["order_id"]].append((i, r["review_score"]))
    orders = table(odd, "purchases", "order_id", "customer_id").drop_duplicates().dropna(subset=["order_id", "order_purchase_timestamp"])
    for o in orders.to_dict("records"):
        for route in {f"{a}_{b}" for a in origins[o["order_id"]] for b in buyers.get(o["customer_id"], ())}:
            w = want[route, o["order_purchase_timestamp"].date().replace(day=1)]
            w[0] += 1
            w[1] += not pd.isna(o["order_delivered_customer_date"])
            w[2] += o["order_delivered_customer_date"] > o["order_estimated_delivery_date"]
            w[3] |= set(reviews[o["order_id"]])
    got = {(r.unique_id, r.month): r for r in O.review_score_by_route(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k, (n, delivered, late, scores) in want.items():
        r = got[k]
        assert (r.n_orders, r.n_delivered, r.n_reviews) == (n, delivered, len(scores))
        assert r.late_share == (late / delivered if delivered else None)
        assert r.mean_score == (sum(s for _, s in scores) / len(scores) if scores else None)
