"""Laws of the augmentation operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandflow.operators import augment as A
from demandflow.operators.ordering import global_row_number


def panel(spark, n_series=5, n=30):
    rows = [(f"r{s}", dt.date(2018, 1, 1) + dt.timedelta(days=7 * i), float((s + 1) * (i % 7 + 1)))
            for s in range(n_series) for i in range(n + s)]
    return spark.createDataFrame(rows, "unique_id string, ds date, y double")


def test_level_shift_laws(spark):
    rows = A.level_shifts(panel(spark), "equal", seed=4).orderBy("unique_id", "ds").collect()
    by = {}
    for r in rows:
        by.setdefault(r.unique_id, []).append(r)
    for rs in by.values():
        segs = [r.segment for r in rs]
        assert segs == sorted(segs)
        sizes = [segs.count(s) for s in sorted(set(segs))]
        assert 3 <= len(sizes) <= 6 and max(sizes) - min(sizes) <= 1
        for s in set(segs):
            fs = {round(r.factor, 12) for r in rs if r.segment == s}
            assert len(fs) == 1
            f = fs.pop()
            assert (0.4 <= f <= 0.8) if s % 2 == 0 else (1.0 <= f <= 2.0)
        assert all(abs(r.y_aug - r.y * r.factor) < 1e-9 for r in rs)


def test_mixup_stays_within_group_range(spark):
    p = panel(spark, 7, 52)
    mix = A.mixup_groups(p, 4, seed=2, length=52).collect()
    pos = A.positions(p).filter(F.col("n") >= 52).withColumn("t", F.col("t") - (F.col("n") - 52)).filter("t >= 0")
    vals = {(r.unique_id, r.t): r.y for r in pos.collect()}
    groups = {}
    for r in mix:
        groups.setdefault(r.group_id, set()).add(r.unique_id)
    assert all(len(g) <= 4 for g in groups.values())
    for r in mix:
        ys = [vals[(u, r.t)] for u in groups[r.group_id]]
        assert min(ys) - 1e-9 <= r.y_mix <= max(ys) + 1e-9


def test_blend_weights(spark):
    rows = A.blend_pairs(panel(spark, 3, 10)).collect()
    assert {(r.first_id, r.second_id) for r in rows} == {("r0", "r1")}
    n = 10
    r2 = [r for r in rows if r.t == int(0.2 * n) - 1][0]
    assert abs(r2.c - 0.1) < 1e-9


def test_noise_and_trend_ignore_partitioning(spark):
    p = panel(spark)
    for f in (lambda d: A.add_noise(d, 2.0, 0.1, 0), lambda d: A.add_trend(d), lambda d: A.add_seasonality(d, seed=1),
              lambda d: A.add_spikes(d, "patch", seed=2), lambda d: A.level_shifts(d, "random", seed=3)):
        a = sorted(map(tuple, f(p).collect()))
        b = sorted(map(tuple, f(p.repartition(5)).collect()))
        assert a == b


def test_spikes_modes(spark):
    p = panel(spark, 2, 40)
    add = A.add_spikes(p, "regular", period=5, width=1, mode="add", seed=0).collect()
    assert any(r.spike != 0 for r in add)
    rep = A.add_spikes(p, "regular", period=5, width=1, mode="replace", seed=0).collect()
    assert all(r.y_aug == r.y for r in rep if r.spike == 0)


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("k")).repartition(13)
    got = sorted((r.rn, r.k) for r in global_row_number(df, [F.col("k")], partitions=5).collect())
    assert [rn for rn, _ in got] == list(range(1, 1001)) and [k for _, k in got] == sorted(k for _, k in got)


def test_random_spikes_are_keyed(spark):
    p = panel(spark, 3, 60)
    a = sorted(map(tuple, A.add_spikes(p, "random", period=6, width=2, seed=5).collect()))
    b = sorted(map(tuple, A.add_spikes(p.repartition(4), "random", period=6, width=2, seed=5).collect()))
    assert a == b and any(r[-2] != 0 for r in a)
