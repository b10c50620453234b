"""Jobs from raw marketplace exports to weekly route panels and model splits.

Flow: clean ids and postal prefixes, keep shipped orders before the cutoff,
give each line its seller (origin) and buyer (destination) region, sum product
volume per route and Monday-based week, then filter sparse routes, fill
missing weeks with zero and split by date into train, validation and test.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.operators import clean as C
from demandflow.operators import geo as G
from demandflow.operators import panel as P
from demandflow.sources.schemas import MARKETPLACE_TABLES
from demandflow.sources.tables import MarketplaceTables, materialize, read_table, write_table, table_path


def line_facts(spark: SparkSession, root: str, approximate_median: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines of kept orders with route regions, week and volume (see ``order_line_facts``)."""
    t = MarketplaceTables(spark, root)
    return P.order_line_facts(t.order_lines, t.purchases, t.shoppers, t.merchants, t.products,
                              approximate_median=approximate_median, keep=keep)


def weekly_route_panel(spark: SparkSession, root: str) -> DataFrame:
    """Sparse weekly panel ``(unique_id, ds, y, total_items)`` of shipped m3 per route."""
    return P.weekly_panel(line_facts(spark, root))


def panel_summary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows, routes, total m3, lines that took the fallback volume and the fallback in cm3."""
    t = MarketplaceTables(spark, root)
    return P.panel_summary(P.counted_panel(line_facts(spark, root)), P.volume_median(t.products))


def run_weekly_route_panel(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the sparse panel and its summary metrics under ``out_dir``; return the written panel."""
    t = MarketplaceTables(spark, root)
    panel = materialize(P.counted_panel(line_facts(spark, root)))
    write_table(panel.drop("n_filled"), os.path.join(out_dir, "weekly_panel"), order_by=["unique_id", "ds"])
    written = spark.read.parquet(os.path.join(out_dir, "weekly_panel"))
    write_table(P.panel_summary(panel, P.volume_median(t.products)).coalesce(1), os.path.join(out_dir, "panel_summary"), fmt="csv")
    return written


def route_activity(spark: SparkSession, root: str, recent: int = 12) -> DataFrame:
    """Per route: first and last week, active weeks, span, density, recent rows and total m3."""
    return P.series_activity(weekly_route_panel(spark, root), recent=recent)


def model_splits(
    spark: SparkSession, root: str, min_active: int = 32, min_density: float = 0.5, min_recent: int = 4,
    val_weeks: int = 4, test_weeks: int = 4, strict: bool = True,
) -> DataFrame:
    """Dense route panel ``(unique_id, ds, y, split)`` of the routes that pass the sparsity filter.

    The sparse panel is materialised once (a checkpoint in the shared folder
    when one is configured): it feeds the activity statistics, the global last
    week and the gap filling. With ``strict`` it is an error if no route passes
    the filter, or none has weeks in every split.
    """
    sparse = materialize(weekly_route_panel(spark, root).select("unique_id", "ds", "y"))
    return splits_of_panel(sparse, min_active, min_density, min_recent, val_weeks, test_weeks, strict)


def splits_of_panel(sparse: DataFrame, min_active: int = 32, min_density: float = 0.5, min_recent: int = 4,
                    val_weeks: int = 4, test_weeks: int = 4, strict: bool = True) -> DataFrame:
    """``model_splits`` of a written sparse panel ``(unique_id, ds, y)``."""
    end = P.global_last_date(sparse)
    activity = P.series_activity(sparse, recent=12)
    kept = P.filter_sparse_series(activity, min_active, min_density, min_recent)
    if strict:
        P.require_rows(kept, "route sparsity filter kept no route")
    dense = P.fill_gaps(sparse.join(kept.select("unique_id"), "unique_id", "left_semi"), kept, end)
    split = P.split_by_date(dense, end, val_weeks, test_weeks)
    common = materialize(P.keep_common_series(split).select("unique_id", "ds", "y", "split"))
    return P.require_rows(common, "no route has weeks in all of train, validation and test") if strict else common


def run_model_splits(spark: SparkSession, root: str, out_dir: str, **kw) -> DataFrame:
    """Write train, val and test tables sorted by ``unique_id, ds`` and per-split statistics.

    Raises when no route survives. Returns the per-split statistics.
    """
    splits = model_splits(spark, root, **kw)
    for name in P.SPLITS:
        write_table(splits.filter(F.col("split") == name).drop("split"), os.path.join(out_dir, name),
                    order_by=["unique_id", "ds"])
    stats = P.split_stats(splits)
    write_table(stats.coalesce(1), os.path.join(out_dir, "split_stats"), fmt="csv")
    if P.SPLITS and spark.read.parquet(os.path.join(out_dir, "test")).isEmpty():
        raise ValueError("no route survives the split")
    return stats


def model_split_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, routes and zero share per split of ``model_splits``."""
    return P.split_stats(model_splits(spark, root))


def position_splits(spark: SparkSession, root: str, val_len: int = 1, test_len: int = 1) -> DataFrame:
    """The sparse panel split per route by row position, keeping all panel columns."""
    return P.split_by_position(weekly_route_panel(spark, root), val_len, test_len)


def run_position_splits(spark: SparkSession, root: str, out_dir: str, val_len: int = 1, test_len: int = 1) -> None:
    """Write one table per positional split, sorted by ``unique_id, ds``."""
    df = materialize(position_splits(spark, root, val_len, test_len))
    for name in P.SPLITS:
        write_table(df.filter(F.col("split") == name).drop("split"), os.path.join(out_dir, name),
                    order_by=["unique_id", "ds"])


def checked_panel(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """The sparse panel as ``(unique_id, ds, y)`` without invalid rows; empty input or output raises."""
    panel = weekly_route_panel(spark, root)
    if strict:
        P.require_rows(panel, "route panel is empty")
    out = P.as_panel(panel)
    if strict:
        P.require_rows(out, "no valid panel row")
    return out


def product_volumes_m3(spark: SparkSession, root: str) -> DataFrame:
    """Volume in m3 of every catalogue product; missing or non-positive volumes take the median."""
    p = read_table(spark, root, "products")
    return P.product_volumes(p).select(
        "product_id", (F.col("volume_cm3") / 1e6).alias("volume_m3"), "filled")


def approx_volume_median(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """The fallback volume median in m3 from approximate quantiles, with the exact count of valid products."""
    p = read_table(spark, root, "products").dropDuplicates()
    v = P.product_volume_cm3(p)
    valid = F.when(v > 0, v)
    return p.agg(
        (F.percentile_approx(valid, 0.5, accuracy) / 1e6).alias("median_m3"),
        F.count(valid).alias("n_valid"),
    )


def region_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Two-digit regions with centroid and dominant state."""
    return G.region_centroids(read_table(spark, root, "geo_points"))


def run_region_nodes(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the region table and the buyer and seller region maps."""
    t = MarketplaceTables(spark, root)
    regions = G.region_centroids(t.geo_points)
    write_table(regions.coalesce(1), os.path.join(out_dir, "regions"), order_by=["region_id"])
    write_table(G.entity_regions(t.shoppers, "customer_id", "customer_zip_code_prefix"),
                os.path.join(out_dir, "customer_regions"))
    write_table(G.entity_regions(t.merchants, "seller_id", "seller_zip_code_prefix"),
                os.path.join(out_dir, "seller_regions"))
    return spark.read.parquet(os.path.join(out_dir, "regions"))


def route_distances(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle km between centroids of each route's origin and destination."""
    routes = weekly_route_panel(spark, root).select("unique_id").distinct()
    return G.route_distances(routes, region_nodes(spark, root))


def cleaning_report(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Per raw table: rows in, rows out, duplicates removed and top null shares after cleaning.

    Each table is read once: its cleaned rows are grouped by all columns with
    their multiplicity, which gives both row counts and the null shares.
    """
    found = _existing_tables(root, tables)
    reports = []
    for name in found:
        raw = read_table(spark, root, name)
        groups = C.distinct_with_counts(C.clean_table_rows(raw, name))
        reports.append(C.quality_report_from_groups(name, groups))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def run_normalize_tables(spark: SparkSession, root: str, out_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Clean every raw table found, write each under its own name, and write the report as JSON.

    The report's counts are taken from the written tables, so the cleaning runs once.
    """
    found = _existing_tables(root, tables)
    reports = []
    for name in found:
        raw = read_table(spark, root, name)
        target = os.path.join(out_dir, name)
        write_table(C.normalize_table(raw, name), target)
        reports.append(C.quality_report(name, raw, spark.read.parquet(target)))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    write_table(report.coalesce(1), os.path.join(out_dir, "normalization_report"), fmt="json")
    return spark.read.json(os.path.join(out_dir, "normalization_report"))


def _existing_tables(root: str, tables: list[str] | None) -> list[str]:
    names = tables or MARKETPLACE_TABLES
    found = [n for n in names if table_path(SparkSession.active(), root, n)]
    if not found:
        raise FileNotFoundError(f"no input table among {names} under {root}")
    return found
