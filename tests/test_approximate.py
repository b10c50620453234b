"""Approximate quantile queries stay within their rank tolerance; source mixing laws on real tables."""

from __future__ import annotations

import os

import numpy as np

from demandflow.plans import marketplace as M
from demandflow.plans import routes as R


def rank_error_ok(values: np.ndarray, got: float, q: float, share: float = 0.01) -> bool:
    v = np.sort(values)
    n = len(v)
    lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right") - 1
    target = q * (n - 1)
    return got in set(v) and min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= share * n + 1


def test_approx_volume_median_within_rank_tolerance(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    r = M.approx_volume_median(spark, root).first()
    p = spark.read.parquet(os.path.join(root, "products.parquet")).toPandas()
    v = (p.product_length_cm * p.product_width_cm * p.product_height_cm).to_numpy()
    v = v[np.isfinite(v) & (v > 0)]
    assert r.n_valid == len(v)
    assert rank_error_ok(v, r.median_m3 * 1e6, 0.5) or rank_error_ok(v, round(r.median_m3 * 1e6, 6), 0.5)


def test_mixed_batches_on_real_tables(spark, sf001):
    rows = R.mixed_batches(spark, sf001).collect()
    n_routes = M.model_splits(spark, sf001).select("unique_id").distinct().count()
    n_series = spark.read.parquet(os.path.join(sf001, "series_packs.parquet")).select("series_id").distinct().count()
    for b in range(1, 5):
        got = [r for r in rows if r.batch == b]
        assert sum(r.source == "a" for r in got) == min(44, n_routes)
        assert sum(r.source == "b" for r in got) == min(20, n_series)
        assert len({(r.source, r.series_key) for r in got}) == len(got)
        assert sorted(r.slot for r in got) == list(range(1, len(got) + 1))
