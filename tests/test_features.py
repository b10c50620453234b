"""Scaling, encodings, lags and training windows on hand-worked series."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from demandflow.operators import features as X
from demandflow.operators import series as S


def weekly(spark, values, sid="a"):
    rows = [(sid, dt.date(2018, 1, 1) + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "unique_id string, ds date, y double")


def test_minmax_constant_history_is_half(spark):
    p = weekly(spark, [5, 5, 5])
    got = X.apply_scale(p, X.minmax_stats(p)).select("y_scaled").collect()
    assert all(abs(r[0] - 0.5) < 1e-12 for r in got)


def test_robust_stats_hand_case(spark):
    df = spark.createDataFrame([([1.0, 2.0, None, 3.0, 4.0],)], "h array<double>")
    st = S.robust_stats(F.col("h"))
    r = df.select(*[v.alias(k) for k, v in st.items()]).first()
    assert r["center"] == 2.0 and abs(r["scale"] - 1.501) < 1e-12


def test_running_mean_targets(spark):
    p = weekly(spark, [1, 2, 4, 9])
    ex = {r.task: r for r in X.training_examples(p, context=32, horizon=3).collect()}
    assert ex[0].target == [2.0, 4.0, 9.0] and ex[1].target == [2.0, 3.0, 5.0] and ex[0].history == [1.0]


def test_position_encoding_formula(spark):
    r = X.position_features(weekly(spark, [1, 2, 3])).orderBy("ds").collect()[2]
    assert r.pos == 2 and len(r.enc) == 36
    for k in range(18):
        f = 10000 ** (-2 * k / 36)
        assert abs(r.enc[2 * k] - math.sin(2 * f)) < 1e-12 and abs(r.enc[2 * k + 1] - math.cos(2 * f)) < 1e-12


def test_cyclic_encoding_layout(spark):
    r = X.cyclic_time_features(weekly(spark, [1, 2])).orderBy("ds").first()
    assert len(r.enc) == 36
    # Year distance 0 (latest year): v - 1 = -1, so the first sine is sin(-pi / 10).
    assert abs(r.enc[0] - math.sin(-math.pi / 10)) < 1e-12
    # Month January: v - 1 = 0, so all month sines are 0 and cosines 1.
    assert r.enc[8:12] == [0.0, 0.0, 0.0, 0.0] and r.enc[12:16] == [1.0, 1.0, 1.0, 1.0]


def test_lag_features_zero_before_start(spark):
    rows = X.lag_features(weekly(spark, [1, 2, 3, 4, 5])).orderBy("ds").collect()
    last = rows[-1].lags
    assert last[:5] == [5.0, 4.0, 3.0, 2.0, 1.0]
    assert last[5:10] == [5.0, 3.0, 1.0, 0.0, 0.0]


def test_sample_windows_laws(spark):
    p = weekly(spark, list(range(80)), "a").unionByName(weekly(spark, list(range(12)), "b")).unionByName(
        weekly(spark, list(range(5)), "c"))
    rows = {r.unique_id: r for r in X.sample_windows(p, seed=3).collect()}
    assert set(rows) == {"a", "b"}
    for sid, n in (("a", 80), ("b", 12)):
        r = rows[sid]
        assert 10 <= r.horizon_len <= 60 and r.context_len + r.horizon_len <= n
        assert r.context_len >= 30 if n >= 40 else (r.horizon_len, r.context_len) == (10, n - 10)
        assert len(r.target) == r.horizon_len and len(r.history) == r.context_len
        assert r.history[-1] + 1 == r.target[0]
        ks = r.kept_steps
        assert ks and ks == list(range(ks[0], ks[-1] + 1)) and 1 <= ks[0] and ks[-1] <= r.horizon_len


def test_sample_windows_ignore_partitioning(spark):
    p = weekly(spark, list(range(40)), "a").unionByName(weekly(spark, list(range(30)), "b"))
    a = sorted(map(tuple, X.sample_windows(p, seed=1).collect()))
    b = sorted(map(tuple, X.sample_windows(p.repartition(7), seed=1).collect()))
    assert a == b


def test_mix_sources_batches(spark):
    a = spark.createDataFrame([(f"r{i}",) for i in range(100)], "series_key string")
    b = spark.createDataFrame([(str(i),) for i in range(10)], "series_key string")
    rows = X.mix_sources(a, b, size=64, fraction=0.7, batches=2, seed=0).collect()
    for batch in (1, 2):
        got = [r for r in rows if r.batch == batch]
        assert sum(r.source == "a" for r in got) == 44 and sum(r.source == "b" for r in got) == 10
        assert len({r.series_key for r in got}) == len(got)
        assert sorted(r.slot for r in got) == list(range(1, len(got) + 1))


def test_cyclic_sub_day_has_56_values(spark):
    r = X.cyclic_time_features(weekly(spark, [1, 2]), sub_day=True).first()
    assert len(r.enc) == 56


def test_tail_padding(spark):
    import datetime as _dt
    packs = spark.createDataFrame(
        [(1, "d", "a", _dt.datetime(2020, 1, 1), "D", [1.0, 2.0, 3.0]), (2, "d", "b", _dt.datetime(2020, 1, 1), "D", [1.0])],
        "series_id bigint, dataset string, item_id string, start timestamp_ntz, freq string, target array<double>")
    rows = S.tail_values(packs, 5, pad=True).collect()
    short = sorted((r.pos, r.y, r.ds) for r in rows if r.series_id == 2)
    assert [p for p, _, _ in short] == [-2, -1, 0] and short[0][1] == 0.0 and short[0][2] is None
    assert S.holdout_windows(packs, 1, 2, require_full=True).select("series_id").distinct().count() == 1


def test_robust_stats_without_values_is_null(spark):
    df = spark.createDataFrame([([None, None],), ([],)], "h array<double>")
    st = S.robust_stats(F.col("h"))
    rows = df.select(*[v.alias(k) for k, v in st.items()]).collect()
    assert all(r["center"] is None and r["scale"] is None and r["n_valid"] == 0 for r in rows)


def test_sample_windows_keep_both_bounds(spark):
    long = [weekly(spark, list(range(n)), f"s{n}") for n in range(40, 100, 4)]
    panel = long[0]
    for p in long[1:]:
        panel = panel.unionByName(p)
    for seed in range(3):
        rows = X.sample_windows(panel, seed=seed).collect()
        assert len(rows) == 15 and all(r.context_len >= 30 and 10 <= r.horizon_len <= 60 for r in rows)
