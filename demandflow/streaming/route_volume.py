"""The weekly route volume panel maintained from a stream of arriving order lines.

Order lines arrive as a stream; purchases, buyers, sellers and products are
static. Each micro-batch cleans ids, drops exact repeated lines (a stateful
deduplication over the whole stream, so a repeat arriving much later still
counts once), joins the static kept-order, region and volume tables, and
updates a running aggregate per (route, week). No watermark closes a week:
late lines for old weeks still update them.

Each trigger appends only the weeks that it changed to the panel table, with
their new totals and the trigger's number, and ``read_panel`` takes the newest
row of each route and week. So nothing is ever deleted or copied, readers always
see whole triggers, and a trigger that is run again after a failure only
repeats its own rows. Progress, the deduplication state and the aggregate live
in the query's checkpoint folder, so a restart after a stop neither loses nor
double-counts lines.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandflow.functions.text import clean_id, route_id
from demandflow.operators import panel as P
from demandflow.operators.geo import entity_regions
from demandflow.sources.schemas import raw_schema
from demandflow.sources.tables import MarketplaceTables, checkpoint_dir, list_folder, materialize, table_path


def _static_side(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    t = MarketplaceTables(spark, root)
    kept = P.filter_orders(t.purchases)
    buyers = entity_regions(t.shoppers, "customer_id", "customer_zip_code_prefix").withColumnRenamed(
        "region_id", "destination")
    orders = materialize(kept.join(buyers, "customer_id").select("order_id", "ds", "destination"))  # read by every trigger
    sellers = entity_regions(t.merchants, "seller_id", "seller_zip_code_prefix").withColumnRenamed("region_id", "origin")
    med = P.volume_median(t.products)
    vols = P.product_volumes(t.products, med).select("product_id", "volume_cm3")
    return orders, sellers, vols, med.select("median_cm3")


def route_volume_updates(lines: DataFrame, orders: DataFrame, sellers: DataFrame, vols: DataFrame,
                         median: DataFrame) -> DataFrame:
    """Streaming aggregate ``(unique_id, ds, volume_cm3, total_items)`` over distinct arrived lines."""
    ln = lines.withColumns({c: clean_id(c) for c in ("order_id", "product_id", "seller_id")})
    ln = ln.filter(F.col("order_id").isNotNull()).dropDuplicates()
    facts = (
        ln.join(orders, "order_id").join(sellers, "seller_id").join(vols, "product_id", "left")
        .crossJoin(F.broadcast(median))
        .withColumn("volume_cm3", F.coalesce("volume_cm3", "median_cm3"))
    )
    return facts.groupBy(route_id("origin", "destination").alias("unique_id"), "ds").agg(
        F.sum("volume_cm3").alias("volume_cm3"), F.count(F.lit(1)).alias("total_items"))


def start_route_volume_stream(spark: SparkSession, root: str, lines_path: str, table: str, checkpoint: str,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the streaming panel job: ``lines_path`` (a folder, or one file) is read as a stream.

    ``table`` holds the panel and ``checkpoint`` the query's progress and state.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).
    """
    reader = spark.readStream.schema(raw_schema("order_lines"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if lines_path.endswith(".parquet") and not list_folder(spark, lines_path):
        # A single file: stream its folder, keeping only that file name.
        lines_path, _, name = lines_path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    lines = reader.parquet(lines_path)
    orders, sellers, vols, med = _static_side(spark, root)
    agg = route_volume_updates(lines, orders, sellers, vols, med)

    def write_changes(batch: DataFrame, epoch: int) -> None:
        changed = batch.select("unique_id", "ds", (F.col("volume_cm3") / 1e6).alias("y"), "total_items", F.lit(epoch).cast("bigint").alias("epoch"))
        changed.write.mode("append").parquet(table)

    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_panel(spark: SparkSession, table: str) -> DataFrame:
    """The current state of a streaming panel table: the newest totals of each route and week."""
    newest = F.max_by(F.struct("y", "total_items"), "epoch").alias("now")
    return spark.read.parquet(table).groupBy("unique_id", "ds").agg(newest).select("unique_id", "ds", "now.y", "now.total_items")


def stream_weekly_route_volume(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming panel over the order lines under ``root`` to completion and return the panel.

    ``work_dir`` holds the panel table and the stream checkpoint; by default a
    fresh folder under the session's checkpoint folder.
    """
    base = work_dir or f"{checkpoint_dir(spark)}/route-volume-stream-{uuid.uuid4().hex}"
    table, ck = os.path.join(base, "panel"), os.path.join(base, "checkpoint")
    src = table_path(spark, root, "order_lines") or f"{root}/order_lines.parquet"
    q = start_route_volume_stream(spark, root, src, table, ck)
    q.awaitTermination()
    return read_panel(spark, table)
