"""Augmented training batches, checked row by row against the series they come from."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from demandflow.plans import routes as R
from demandflow.plans.benchmark import packs
from demandflow.plans.marketplace import model_splits


@pytest.fixture(scope="module")
def series(spark, sf001):
    out = defaultdict(list)
    for r in model_splits(spark, sf001).orderBy("unique_id", "ds").collect():
        out["a", r.unique_id].append(r.y)
    periods = {"a": 4}
    for r in packs(spark, sf001).collect():
        out["b", str(r.series_id)] = list(r.target)
        periods[str(r.series_id)] = {"h": 24, "D": 7, "W": 4, "M": 12, "Q": 4}[r.freq]
    return out, periods


def test_batches_follow_from_their_series(spark, sf001, series):
    values, periods = series
    rows = R.training_batches(spark, sf001).collect()
    assert rows and len({(r.batch, r.slot) for r in rows}) == len(rows) == len({(r.batch, r.source, r.series_key) for r in rows})
    kinds = Counter((r.batch, r.augment, r.task) for r in rows)
    assert len({k[:2] for k in kinds}) == 12 and len({(k[0], k[2]) for k in kinds}) == 8
    usable = Counter(s for (s, _), v in values.items() if len(v) >= 11 and None not in v)
    for batch in range(1, 5):
        drawn = Counter(r.source for r in rows if r.batch == batch)
        assert drawn == Counter({"a": min(44, usable["a"]), "b": min(20, usable["b"])})
    for r in rows:
        whole = values[r.source, r.series_key]
        n, steps, size = len(whole), len(r.target), len(r.factor)
        assert len(r.history) + steps == size and r.period == periods["a" if r.source == "a" else r.series_key]
        assert (10 <= steps <= 60 and 30 <= len(r.history) <= 323) if n >= 40 else (steps, size) == (10, n)
        window, factor = np.array(whole[-size:]), np.array(r.factor)
        scaled = window * factor
        target = scaled[len(r.history) :]
        assert np.allclose(r.history, scaled[: len(r.history)])
        assert np.allclose(r.target, target if r.task == 0 else np.cumsum(target) / np.arange(1, steps + 1))
        if r.augment == "none":
            assert set(r.factor) == {1.0}
        elif r.augment == "spike":
            peak = int(np.argmax(window[: r.period]))
            at = np.arange(size) % r.period == peak
            assert len(set(factor[at])) == 1 and 1.5 <= factor[at][0] <= 3 and set(factor[~at]) <= {1.0}
        else:
            cuts = np.flatnonzero(np.diff(factor)) + 1
            lengths = np.diff([0, *cuts, size])
            assert 3 <= len(lengths) <= 6 and lengths.max() - lengths.min() <= 1
            levels = factor[[0, *cuts]]
            assert all(0.4 <= x <= 0.8 for x in levels[::2]) and all(1 <= x <= 2 for x in levels[1::2])


def test_draws_do_not_depend_on_partitioning(spark, sf001):
    first = sorted(map(repr, R.training_batches(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(map(repr, R.training_batches(spark, sf001).collect())) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
