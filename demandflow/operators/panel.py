"""Weekly demand panels per origin-destination route.

The heavy step is ``order_line_facts``: it joins the line table (the largest
input) to kept orders, buyer and seller regions and product volumes. Exact
repeats are dropped by whole-row hashing; joins are left to the planner and
adaptive execution (broadcast of the fixed-size tables, skew splitting of hot
keys). Everything after ``weekly_panel`` works on at most
``regions^2 x weeks`` rows, whatever the size of the line table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions.text import clean_id, route_id
from demandflow.functions.time import week_start
from demandflow.operators.geo import entity_regions

# Order states whose goods are on their way or delivered.
SHIPPED_STATUSES = ["delivered", "shipped", "invoiced", "processing", "approved"]

# Orders on or after this moment fall outside the panel (data collection cutoff).
PANEL_CUTOFF = "2018-08-27 00:00:00"

# Product volume used when no catalogue product has a usable volume, in cm3.
FALLBACK_VOLUME_CM3 = 1000.0

SPLITS = ["train", "val", "test"]


def _ts(value: str) -> Column:
    return F.lit(dt.datetime.fromisoformat(value)).cast("timestamp_ntz")


def filter_orders(orders: DataFrame, statuses: list[str] | None = None, before: str = PANEL_CUTOFF,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept orders ``(order_id, customer_id, ds)``: listed status, purchase time present and before the cutoff.

    Ids are cleaned and exact repeated rows count once. ``keep`` names further columns of ``orders`` to keep.
    """
    o = orders.select(
        clean_id("order_id").alias("order_id"),
        clean_id("customer_id").alias("customer_id"),
        "order_status",
        F.col("order_purchase_timestamp").alias("ts"),
        *keep,
    )
    o = o.filter(
        F.col("order_status").isin(statuses or SHIPPED_STATUSES)
        & F.col("ts").isNotNull()
        & (F.col("ts") < _ts(before))
    )
    return o.dropDuplicates().select("order_id", "customer_id", week_start("ts").alias("ds"), *keep)


def product_volume_cm3(products: DataFrame) -> Column:
    """Length x width x height in cm3 (null when any dimension is missing)."""
    return F.col("product_length_cm") * F.col("product_width_cm") * F.col("product_height_cm")


def volume_median(products: DataFrame, approximate: bool = False, accuracy: int = 10000,
                  fallback_cm3: float = FALLBACK_VOLUME_CM3) -> DataFrame:
    """One row: ``median_cm3`` of positive catalogue volumes (``fallback_cm3`` if none) and ``n_valid``.

    Exact by default (interpolated); ``approximate`` uses ``percentile_approx``,
    whose rank error is at most ``1 / accuracy`` of the count.
    """
    v = product_volume_cm3(products)
    valid = F.when(v > 0, v)
    med = F.percentile_approx(valid, 0.5, accuracy).cast("double") if approximate else F.median(valid)
    return products.agg(
        F.coalesce(med, F.lit(float(fallback_cm3))).alias("median_cm3"),
        F.count(valid).alias("n_valid"),
    )


def product_volumes(products: DataFrame, median: DataFrame | None = None) -> DataFrame:
    """``(product_id, volume_cm3, filled)`` per distinct catalogue row; bad volumes take the median."""
    p = products.dropDuplicates().withColumn("product_id", clean_id("product_id"))
    median = median if median is not None else volume_median(p)
    v = product_volume_cm3(p)
    return (
        p.crossJoin(F.broadcast(median.select("median_cm3")))
        .select(
            "product_id",
            F.when(v > 0, v).otherwise(F.col("median_cm3")).alias("volume_cm3"),
            (~F.coalesce(v > 0, F.lit(False))).alias("filled"),
        )
    )


def order_line_facts(
    lines: DataFrame, orders: DataFrame, shoppers: DataFrame, merchants: DataFrame, products: DataFrame,
    statuses: list[str] | None = None, before: str = PANEL_CUTOFF, approximate_median: bool = False, keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per distinct line of a kept order whose buyer and seller regions are known.

    Columns: ``order_id, product_id, origin, destination, ds, volume_cm3, filled`` and those of ``orders`` that ``keep`` names.
    Destination is the buyer's region, origin the seller's; lines whose product
    is missing from the catalogue or has no usable volume take the median.

    Partitioning: whole-row deduplication hashes all columns (copies are
    combined map-side, and no single key decides where rows go); the joins on
    ``order_id`` and ``customer_id`` get their shuffles from the planner, so
    adaptive execution can split a hot key across tasks. The catalogue
    (product ids are unique) and seller table are fixed in size and are
    broadcast under the planner's size threshold; the catalogue median is one
    broadcast row.
    """
    kept = filter_orders(orders, statuses, before, keep)
    buyers = entity_regions(shoppers, "customer_id", "customer_zip_code_prefix").withColumnRenamed(
        "region_id", "destination")
    sellers = entity_regions(merchants, "seller_id", "seller_zip_code_prefix").withColumnRenamed(
        "region_id", "origin")
    med = volume_median(products, approximate=approximate_median)
    vols = products.select(clean_id("product_id").alias("product_id"), product_volume_cm3(products).alias("__v"))

    ln = lines.withColumns({c: clean_id(c) for c in ("order_id", "product_id", "seller_id")})
    ln = ln.filter(F.col("order_id").isNotNull()).dropDuplicates()

    kept_orders = kept.join(buyers, "customer_id", "inner").select("order_id", "ds", "destination", *keep)
    facts = (
        ln.select("order_id", "product_id", "seller_id")
        .join(kept_orders, "order_id", "inner")
        .join(sellers, "seller_id", "inner")
        .join(vols, "product_id", "left")
        .crossJoin(F.broadcast(med.select("median_cm3")))
    )
    usable = F.coalesce(F.col("__v") > 0, F.lit(False))
    return facts.select(
        "order_id", "product_id", "origin", "destination", "ds",
        F.when(usable, F.col("__v")).otherwise(F.col("median_cm3")).alias("volume_cm3"),
        (~usable).alias("filled"), *keep,
    )


def weekly_panel(facts: DataFrame) -> DataFrame:
    """Per route and purchase week: ``y`` = summed volume in m3, ``total_items`` = line count.

    Volumes are summed in cm3 (whole numbers here, so the sum is exact in any
    order) and divided once. Weeks without lines have no row.
    """
    return counted_panel(facts).drop("n_filled")


def counted_panel(facts: DataFrame) -> DataFrame:
    """``weekly_panel`` with ``n_filled``, the number of lines that took the median volume."""
    return facts.groupBy(route_id("origin", "destination").alias("unique_id"), "ds").agg(
        (F.sum("volume_cm3") / 1e6).alias("y"), F.count(F.lit(1)).alias("total_items"), F.count_if("filled").alias("n_filled"))


def panel_summary(panel: DataFrame, median: DataFrame) -> DataFrame:
    """Headline metrics of a ``counted_panel`` as ``(metric, value)`` rows: rows, routes, m3, filled lines, fallback cm3."""
    p = panel.agg(
        F.count(F.lit(1)).cast("double").alias("rows_panel"),
        F.count_distinct("unique_id").cast("double").alias("active_routes"),
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("total_volume_m3"),
        F.coalesce(F.sum("n_filled"), F.lit(0)).cast("double").alias("rows_missing_product_volume_filled"),
    )
    m = median.select(F.col("median_cm3").alias("median_product_volume_cm3_fallback"))
    names = ["rows_panel", "active_routes", "total_volume_m3", "rows_missing_product_volume_filled",
             "median_product_volume_cm3_fallback"]
    return p.crossJoin(m).unpivot([], names, "metric", "value")


def global_last_date(panel: DataFrame, col: str = "ds") -> DataFrame:
    """One row with the latest date over all series, ``G``."""
    return panel.agg(F.max(col).alias("global_last_ds"))


def series_activity(panel: DataFrame, recent: int = 12, as_of: str | None = None) -> DataFrame:
    """Per series: first and last week, rows, span in weeks, density, recent rows and total.

    ``recent`` counts rows on or after ``G - (recent - 1)`` weeks, where ``G`` is
    the latest date over all series, or ``as_of`` when given (which also hides
    later rows, to avoid look-ahead). Zero-volume rows count as active.
    """
    src = panel if as_of is None else panel.filter(F.col("ds") <= F.to_date(F.lit(as_of)))
    g = global_last_date(src) if as_of is None else src.sparkSession.range(1).select(
        F.to_date(F.lit(as_of)).alias("global_last_ds"))
    since = F.date_sub(F.col("global_last_ds"), 7 * (recent - 1))
    stats = (
        src.crossJoin(F.broadcast(g))
        .groupBy("unique_id")
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count(F.lit(1)).alias("n_active"),
            F.count_if(F.col("ds") >= since).alias("n_recent"),
            F.sum("y").alias("total"),
        )
    )
    span = (F.datediff("last_ds", "first_ds") / 7).cast("bigint") + 1
    return stats.select(
        "unique_id", "first_ds", "last_ds", "n_active", span.alias("span"),
        (F.col("n_active") / F.greatest(span, F.lit(1))).alias("density"),
        "n_recent", "total",
    )


def filter_sparse_series(activity: DataFrame, min_active: int = 32, min_density: float = 0.5,
                         min_recent: int = 4) -> DataFrame:
    """Series meeting all three inclusive thresholds (rows of ``series_activity``)."""
    return activity.filter(
        (F.col("n_active") >= min_active) & (F.col("density") >= min_density) & (F.col("n_recent") >= min_recent)
    )


def fill_gaps(panel: DataFrame, kept: DataFrame, end: DataFrame, step_days: int = 7, fill: float = 0.0) -> DataFrame:
    """A regular grid per kept series from its first date to the global ``end``; gaps take ``fill``.

    ``kept`` has ``unique_id`` and ``first_ds``; ``end`` is a one-row frame with
    ``global_last_ds``. Only ``unique_id, ds, y`` are kept.
    """
    grid = (
        kept.select("unique_id", "first_ds")
        .crossJoin(F.broadcast(end))
        .select("unique_id", F.explode(F.sequence(
            F.col("first_ds"), F.col("global_last_ds"), F.expr(f"INTERVAL {step_days} DAYS"))).alias("ds"))
    )
    return (
        grid.join(panel.select("unique_id", "ds", "y"), ["unique_id", "ds"], "left")
        .select("unique_id", "ds", F.coalesce(F.col("y"), F.lit(float(fill))).alias("y"))
    )


def split_by_date(panel: DataFrame, end: DataFrame, val_weeks: int = 4, test_weeks: int = 4) -> DataFrame:
    """Adds ``split``: test from ``G - (test - 1)`` weeks, validation the ``val`` weeks before, else train."""
    g = F.col("global_last_ds")
    test_start = F.date_sub(g, 7 * (test_weeks - 1))
    val_start = F.date_sub(test_start, 7 * val_weeks)
    split = F.when(F.col("ds") >= test_start, "test").when(F.col("ds") >= val_start, "val").otherwise("train")
    return panel.crossJoin(F.broadcast(end)).withColumn("split", split).drop("global_last_ds")


def keep_common_series(split_panel: DataFrame, splits: list[str] | None = None) -> DataFrame:
    """Series present in every split; a window over the series counts its distinct splits."""
    need = len(splits or SPLITS)
    w = Window.partitionBy("unique_id")
    n = F.size(F.collect_set("split").over(w))
    return split_panel.withColumn("__n_splits", n).filter(F.col("__n_splits") == need).drop("__n_splits")


def split_stats(split_panel: DataFrame) -> DataFrame:
    """Per split: rows, distinct series and share of zero values."""
    return split_panel.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_id").alias("uids"),
        F.avg((F.col("y") == 0).cast("double")).alias("zero_ratio"),
    )


def split_by_position(panel: DataFrame, val_len: int = 1, test_len: int = 1, id_col: str = "unique_id",
                      time_col: str = "ds") -> DataFrame:
    """Per series of ``n`` rows: train ends at ``max(1, n - val - test)``, validation ``val_len`` later.

    All columns are kept; a ``split`` column is added.
    """
    if val_len < 0 or test_len < 0:
        raise ValueError("val_len and test_len must be non-negative")
    missing = [c for c in (id_col, time_col) if c not in panel.columns]
    if missing:
        raise ValueError(f"panel lacks required columns {missing}")
    w = Window.partitionBy(id_col).orderBy(time_col)
    out = panel.withColumns({"__pos": F.row_number().over(w), "__n": F.count(F.lit(1)).over(Window.partitionBy(id_col))})
    a = F.greatest(F.lit(1), F.col("__n") - val_len - test_len)
    b = F.least(F.col("__n"), a + val_len)
    split = F.when(F.col("__pos") <= a, "train").when(F.col("__pos") <= b, "val").otherwise("test")
    return out.withColumn("split", split).drop("__pos", "__n")


def concat_history(*splits: DataFrame) -> DataFrame:
    """Bag union of split tables by column name."""
    out = splits[0]
    for s in splits[1:]:
        out = out.unionByName(s)
    return out


def as_panel(df: DataFrame, id_col: str = "unique_id", time_col: str = "ds", value_col: str = "y",
             drop_invalid: bool = True) -> DataFrame:
    """Project onto ``(unique_id, ds, y)`` with ``y`` as double; drop rows with a null key or value or ``y < 0``."""
    out = df.select(
        F.col(id_col).cast("string").alias("unique_id"),
        F.col(time_col).alias("ds"),
        F.col(value_col).try_cast("double").alias("y"),
    )
    if drop_invalid:
        out = out.filter(
            F.col("unique_id").isNotNull() & F.col("ds").isNotNull() & F.col("y").isNotNull() & (F.col("y") >= 0))
    return out


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise ``ValueError`` when ``df`` has no row (one short action)."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows")
    return df
