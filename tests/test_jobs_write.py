"""Jobs that write their outputs: round trips of what they write."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from demandflow.plans import benchmark as B
from demandflow.plans import marketplace as M
from demandflow.sources.tables import append_new_results


def test_panel_job_writes_panel_and_summary(spark, sf001, out_dir):
    written = M.run_weekly_route_panel(spark, sf001, out_dir)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, M.weekly_route_panel(spark, sf001).collect()))
    summary = spark.read.option("header", True).csv(os.path.join(out_dir, "panel_summary"))
    assert {r.metric for r in summary.collect()} == {
        "rows_panel", "active_routes", "total_volume_m3", "rows_missing_product_volume_filled",
        "median_product_volume_cm3_fallback"}


def test_split_job_writes_sorted_splits(spark, sf001, out_dir):
    stats = M.run_model_splits(spark, sf001, out_dir)
    assert {r.split for r in stats.collect()} == {"train", "val", "test"}
    for name in ("train", "val", "test"):
        rows = [(r.unique_id, r.ds) for r in spark.read.parquet(os.path.join(out_dir, name)).collect()]
        assert rows == sorted(rows)


def test_splits_partition_the_dense_panel(spark, sf001):
    s = M.model_splits(spark, sf001)
    assert s.count() == s.select("unique_id", "ds").distinct().count()
    per = s.groupBy("unique_id").agg(F.countDistinct("split").alias("k")).filter("k <> 3")
    assert per.count() == 0


def test_gap_filling_keeps_totals(spark, sf001):
    dense = M.model_splits(spark, sf001).groupBy("unique_id").agg(F.sum("y").alias("a"))
    sparse = M.weekly_route_panel(spark, sf001).groupBy("unique_id").agg(F.sum("y").alias("b"))
    for r in dense.join(sparse, "unique_id").collect():
        assert abs(r.a - r.b) < 1e-9


def test_normalize_job_writes_tables_and_report(spark, odd, out_dir):
    report = M.run_normalize_tables(spark, odd, out_dir)
    rows = {r.table_name: r for r in report.collect()}
    assert set(rows) == {"purchases", "order_lines", "shoppers", "merchants", "products", "category_names",
                         "geo_points", "payments", "reviews"}
    for name, r in rows.items():
        cleaned = spark.read.parquet(os.path.join(out_dir, name))
        assert cleaned.count() == r.rows_out == cleaned.distinct().count()
        assert r.duplicates_removed == r.rows_in - r.rows_out
    prods = spark.read.parquet(os.path.join(out_dir, "products"))
    assert prods.filter(F.col("product_weight_g").isNull() | F.col("product_category_name").isNull()).count() == 0


def test_cleaning_report_matches_written_report(spark, odd, out_dir):
    lazy = {r.table_name: (r.rows_in, r.rows_out, dict(r.top_missing)) for r in M.cleaning_report(spark, odd).collect()}
    M.run_normalize_tables(spark, odd, out_dir)
    written = spark.read.json(os.path.join(out_dir, "normalization_report")).collect()
    for r in written:
        rows_in, rows_out, top = lazy[r.table_name]
        assert (r.rows_in, r.rows_out) == (rows_in, rows_out)
        got = {k: v for k, v in r.top_missing.asDict().items() if v is not None}
        assert got.keys() == top.keys() and all(abs(got[k] - top[k]) < 1e-9 for k in got)
        assert len(top) <= 8 and all(v > 0 for v in top.values())


def test_resume_sweep_after_stop(spark, sf001, out_dir):
    store = os.path.join(out_dir, "scores")
    full = B.backtest_grid(spark, sf001)
    # A stopped run can leave one data set of one cell.
    first = full.filter(F.col("context") == 64).orderBy("dataset", "horizon").limit(1)
    first.write.parquet(store)
    final = B.run_resume_sweep(spark, sf001, store)
    again = B.run_resume_sweep(spark, sf001, store)
    def key(rows):
        return sorted((r.dataset, r.context, r.horizon, r.n_series, round(r.mae, 9)) for r in rows)

    assert key(final.collect()) == key(full.collect()) == key(again.collect())


def test_append_new_results_skips_stored_keys(spark, out_dir):
    path = os.path.join(out_dir, "store")
    a = spark.createDataFrame([("x", 1, 1.0), ("y", 2, 2.0)], "k string, n int, v double")
    append_new_results(a, path, ["k", "n"])
    b = spark.createDataFrame([("y", 2, 9.0), ("z", 3, 3.0)], "k string, n int, v double")
    append_new_results(b, path, ["k", "n"])
    got = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert got == [("x", 1, 1.0), ("y", 2, 2.0), ("z", 3, 3.0)]


def test_region_job_writes_regions_and_maps(spark, sf001, out_dir):
    regions = M.run_region_nodes(spark, sf001, out_dir)
    assert sorted(map(tuple, regions.collect())) == sorted(map(tuple, M.region_nodes(spark, sf001).collect()))
    for name, key in (("customer_regions", "customer_id"), ("seller_regions", "seller_id")):
        t = spark.read.parquet(os.path.join(out_dir, name))
        assert t.columns == [key, "region_id"] and t.count() == t.distinct().count() > 0
        assert t.filter(F.col(key) != F.lower(F.trim(F.col(key)))).count() == 0
