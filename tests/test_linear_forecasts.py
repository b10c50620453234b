"""Global linear and recursive route forecasts against a NumPy computation of the same definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from demandflow.plans import marketplace as M
from demandflow.plans import routes as R


def numpy_forecasts(splits: pd.DataFrame):
    hist = splits[splits.split != "test"]
    lo = hist.groupby("unique_id").y.min() - 1e-3
    hi = hist.groupby("unique_id").y.max() + 1e-3
    rows_x, rows_y = [], []
    for uid, g in splits[splits.split == "train"].sort_values("ds").groupby("unique_id"):
        z = ((g.y - lo[uid]) / (hi[uid] - lo[uid])).to_numpy()
        for s in range(len(z) - 11):
            rows_x.append(np.r_[1.0, z[s:s + 8]])
            rows_y.append(z[s + 8:s + 12])
    x, y = np.array(rows_x), np.array(rows_y)
    coefs = [np.linalg.lstsq(x, y[:, k], rcond=None)[0] for k in range(4)]
    direct, recursive = {}, {}
    for uid, g in splits.sort_values("ds").groupby("unique_id"):
        h = g[g.split != "test"].y.to_numpy()
        t = g[g.split == "test"]
        if len(h) < 8:
            continue
        z = (h[-8:] - lo[uid]) / (hi[uid] - lo[uid])
        vals = list(h)
        for k, ds in enumerate(t.ds, start=1):
            direct[(uid, ds)] = max(0.0, lo[uid] + (hi[uid] - lo[uid]) * (coefs[k - 1][0] + coefs[k - 1][1:] @ z))
            a, b = min(vals) - 1e-3, max(vals) + 1e-3
            zz = (np.array(vals[-8:]) - a) / (b - a)
            v = a + (b - a) * (coefs[0][0] + coefs[0][1:] @ zz)
            vals.append(v)
            recursive[(uid, ds)] = max(0.0, v)
    return direct, recursive


def test_linear_forecasts_match_numpy(spark, sf001):
    splits = M.model_splits(spark, sf001).toPandas()
    direct, recursive = numpy_forecasts(splits)
    got_d = {(r.unique_id, r.ds): r.yhat for r in R.global_linear_forecast(spark, sf001).collect()}
    got_r = {(r.unique_id, r.ds): r.yhat for r in R.recursive_forecast(spark, sf001).collect()}
    assert got_d.keys() == direct.keys() and got_r.keys() == recursive.keys() and direct
    for key, v in direct.items():
        assert abs(got_d[key] - v) < 1e-6 * max(1.0, abs(v))
    for key, v in recursive.items():
        assert abs(got_r[key] - v) < 1e-6 * max(1.0, abs(v))
