"""The streaming route panel equals the batch panel, with late and repeated lines and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from demandflow.plans.marketplace import weekly_route_panel
from demandflow.streaming.route_volume import read_panel, start_route_volume_stream


def norm(rows):
    return sorted((r.unique_id, r.ds, round(r.y, 9), r.total_items) for r in rows)


def test_stream_with_restart_matches_batch(spark, sf001, out_dir):
    lines = spark.read.parquet(os.path.join(sf001, "order_lines.parquet"))
    src = os.path.join(out_dir, "incoming")
    # Three arrival files: the third repeats a slice of the first (repeats far apart) and
    # carries the oldest lines last (late arrivals).
    ordered = lines.orderBy(F.col("shipping_limit_date").desc_nulls_last())
    parts = ordered.randomSplit([0.4, 0.3, 0.3], seed=7)
    parts[2] = parts[2].unionByName(parts[0].limit(50))
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(src, f"batch={i}"))
    table, ck = os.path.join(out_dir, "panel"), os.path.join(out_dir, "ck")
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(src) for f in fs if f.endswith(".parquet"))
    flat = os.path.join(out_dir, "flat")
    os.makedirs(flat)

    def run(*numbers):
        for i in numbers:
            os.link(files[i], os.path.join(flat, f"part-{i}.parquet"))
        start_route_volume_stream(spark, sf001, flat, table, ck, max_files_per_trigger=1).awaitTermination()
        return norm(read_panel(spark, table).collect())

    want = norm(weekly_route_panel(spark, sf001).collect())
    # The first run ends after one file; the second one goes on from the checkpoint with the two others.
    first = run(0)
    assert 0 < sum(r[3] for r in first) < sum(r[3] for r in want)
    assert run(1, 2) == want
    # A third run finds nothing new.
    assert run() == want
    assert spark.read.parquet(table).select("epoch").distinct().count() == 3


def test_a_repeated_trigger_changes_nothing(spark, out_dir):
    table = os.path.join(out_dir, "panel")
    rows = "select * from values ('01_02', date'2018-01-01', {y}D, {n}L, {epoch}L) t(unique_id, ds, y, total_items, epoch)"
    for y, n, epoch in [(1.0, 1, 0), (3.0, 2, 1), (3.0, 2, 1)]:
        spark.sql(rows.format(y=y, n=n, epoch=epoch)).write.mode("append").parquet(table)
    assert [(r.y, r.total_items) for r in read_panel(spark, table).collect()] == [(3.0, 2)]
