"""Postal regions: centroids, dominant state and the region of each buyer and seller.

A region is the two-digit head of a five-digit postal prefix, so the region
table has at most 100 rows at any data size; it is broadcast wherever it is
joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.functions.text import clean_id, clean_zip, region_of_zip, strip_space
from demandflow.functions.geo import haversine_km


def valid_points(geo: DataFrame) -> DataFrame:
    """Postal points with a valid prefix and coordinates.

    Exact repeats need no shuffle of their own: ``first_per_key`` keeps one
    point per prefix, which a repeat cannot change. Columns: ``zip``, ``region_id``, ``lat``, ``lng``, ``state`` (trimmed, upper-cased).
    """
    pts = geo.select(
        clean_zip("geolocation_zip_code_prefix").alias("zip"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
        F.upper(strip_space("geolocation_state")).alias("state"),
    )
    pts = pts.filter(F.col("zip").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return pts.withColumn("region_id", F.substring("zip", 1, 2))


def first_per_key(points: DataFrame, key: str = "zip", order_by: tuple[str, ...] = ("lat", "lng", "state")) -> DataFrame:
    """One row per ``key``: the smallest by ``order_by`` (an explicit order stands in for file order)."""
    ordered = F.struct(*[F.col(c) for c in order_by])
    keep = [c for c in points.columns if c != key]
    return (
        points.groupBy(key)
        .agg(F.min(F.struct(ordered.alias("__o"), *[F.col(c) for c in keep])).alias("__first"))
        .select(key, *[F.col(f"__first.{c}").alias(c) for c in keep])
    )


def region_centroids(geo: DataFrame) -> DataFrame:
    """Per region: mean latitude and longitude of one point per prefix, and the most frequent state.

    State ties go to the alphabetically lowest; null and 'NONE' are ignored.
    Two aggregations, both with map-side partial aggregation: per prefix, then
    per region (at most 100 groups).
    """
    kept = first_per_key(valid_points(geo))
    centroid = kept.groupBy("region_id").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    votes = (
        kept.filter(F.col("state").isNotNull() & (F.col("state") != "NONE"))
        .groupBy("region_id", "state").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("region_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("state"))).alias("__top"))
        .select("region_id", F.col("__top.state").alias("state"))
    )
    return centroid.join(votes, "region_id", "left").select("region_id", "lat", "lng", "state")


def entity_regions(df: DataFrame, id_col: str, zip_col: str) -> DataFrame:
    """Distinct ``(id, region_id)`` pairs with cleaned ids; rows without a region are dropped.
    """
    return (
        df.select(clean_id(id_col).alias(id_col), region_of_zip(zip_col).alias("region_id"))
        .filter(F.col("region_id").isNotNull())
        .distinct()
    )


def route_distances(routes: DataFrame, regions: DataFrame, route_col: str = "unique_id") -> DataFrame:
    """Great-circle km between the origin and destination centroids of each route (null if unknown)."""
    cen = F.broadcast(regions.select("region_id", "lat", "lng"))
    o = cen.select(F.col("region_id").alias("origin"), F.col("lat").alias("o_lat"), F.col("lng").alias("o_lng"))
    d = cen.select(F.col("region_id").alias("destination"), F.col("lat").alias("d_lat"), F.col("lng").alias("d_lng"))
    r = routes.select(
        route_col,
        F.split_part(F.col(route_col), F.lit("_"), F.lit(1)).alias("origin"),
        F.split_part(F.col(route_col), F.lit("_"), F.lit(2)).alias("destination"),
    )
    return (
        r.join(o, "origin", "left").join(d, "destination", "left")
        .select(route_col, "origin", "destination",
                haversine_km(F.col("o_lat"), F.col("o_lng"), F.col("d_lat"), F.col("d_lng")).alias("km"))
    )
