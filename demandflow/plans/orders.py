"""Order-level service and payment statistics per route and week, and the account of lines lost on the way.

Delivery lead times and review scores show how well each origin-destination
route serves buyers, a service constraint next to cost when choosing hubs; the
payment mix shows how order value splits across payment types over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.functions.text import clean_id, route_id
from demandflow.functions.time import week_start
from demandflow.operators.geo import entity_regions
from demandflow.operators.lateness import late_risk
from demandflow.operators.panel import PANEL_CUTOFF, SHIPPED_STATUSES
from demandflow.sources.tables import MarketplaceTables, materialize, write_table

SECONDS_PER_DAY = 86400.0


def route_delivery_lead_times(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per route and purchase month: delivered orders, median and 90th percentile lead days, late share.

    An order counts once per route it ships on (distinct order and route).
    Lead days run from purchase to delivery to the buyer; an order is late when
    delivered after its estimated date. Percentiles are the smallest lead time
    with at least that share of the group's orders at or below it, computed
    with a bounded-memory sketch (exact for groups below ``accuracy`` orders),
    so a route holding most orders does not hold them all in one buffer.
    """
    t = MarketplaceTables(spark, root)
    o = t.purchases.select(
        clean_id("order_id").alias("order_id"), clean_id("customer_id").alias("customer_id"),
        F.col("order_purchase_timestamp").alias("bought"), F.col("order_delivered_customer_date").alias("delivered"),
        F.col("order_estimated_delivery_date").alias("estimated"),
    ).filter(F.col("order_id").isNotNull() & F.col("bought").isNotNull() & F.col("delivered").isNotNull()).dropDuplicates()
    buyers = entity_regions(t.shoppers, "customer_id", "customer_zip_code_prefix").withColumnRenamed("region_id", "destination")
    sellers = entity_regions(t.merchants, "seller_id", "seller_zip_code_prefix").withColumnRenamed("region_id", "origin")
    ln = t.order_lines.select(clean_id("order_id").alias("order_id"), clean_id("seller_id").alias("seller_id"))
    routes = ln.join(sellers, "seller_id").select("order_id", "origin").distinct()
    j = o.join(buyers, "customer_id").join(routes, "order_id")
    lead = F.timestamp_diff("SECOND", F.col("bought"), F.col("delivered")) / SECONDS_PER_DAY
    j = j.select(route_id("origin", "destination").alias("unique_id"), F.trunc(F.to_date("bought"), "month").alias("month"),
                 "order_id", lead.alias("lead_days"), (F.col("delivered") > F.col("estimated")).alias("late"))
    j = j.dropDuplicates(["unique_id", "order_id"])
    return j.groupBy("unique_id", "month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("lead_days", 0.5, accuracy).alias("median_days"),
        F.percentile_approx("lead_days", 0.9, accuracy).alias("p90_days"),
        F.avg(F.col("late").cast("double")).alias("late_share"),
    )


def order_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase week and payment type: orders, paid value, share of the week's value, mean instalments.

    Payments are deduplicated whole-row and matched to orders by cleaned id;
    the distinct-order count is spread on ``order_id``, so a dominant payment
    type does not concentrate it.
    """
    t = MarketplaceTables(spark, root)
    o = t.purchases.select(clean_id("order_id").alias("order_id"), F.col("order_purchase_timestamp").alias("bought")) \
        .filter(F.col("order_id").isNotNull() & F.col("bought").isNotNull()).dropDuplicates()
    o = o.groupBy("order_id").agg(F.min("bought").alias("bought"))
    p = t.payments.withColumn("order_id", clean_id("order_id")).dropDuplicates()
    j = p.join(o, "order_id").withColumn("ds", week_start("bought"))
    per = j.groupBy("ds", "payment_type").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("payment_value").alias("payment_value"),
        F.avg("payment_installments").alias("mean_installments"),
    )
    week = per.groupBy("ds").agg(F.sum("payment_value").alias("__week"))
    share = F.when(F.col("__week") != 0, F.col("payment_value") / F.col("__week"))
    return per.join(week, "ds").select("ds", "payment_type", "n_orders", "payment_value", share.alias("value_share"),
                                       "mean_installments")


def review_score_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Per route and purchase month: orders, delivered orders, late share, reviews and their mean score.

    Every order with a purchase time counts, whatever its status, once on each route between a seller's region and
    its buyer's. Reviews are summed per order before they meet the orders, so long texts never travel with them.
    """
    t = MarketplaceTables(spark, root)
    o = t.purchases.withColumns({c: clean_id(c) for c in ("order_id", "customer_id")}).where("order_purchase_timestamp is not null")
    delivered = F.col("order_delivered_customer_date")
    o = o.dropDuplicates().select(
        "order_id", "customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"),
        delivered.isNotNull().alias("delivered"), (delivered > F.col("order_estimated_delivery_date")).alias("late"))
    buyers = entity_regions(t.shoppers, "customer_id", "customer_zip_code_prefix").withColumnRenamed("region_id", "destination")
    sellers = entity_regions(t.merchants, "seller_id", "seller_zip_code_prefix").withColumnRenamed("region_id", "origin")
    ln = t.order_lines.select(clean_id("order_id").alias("order_id"), clean_id("seller_id").alias("seller_id")).distinct()
    origins = ln.join(sellers, "seller_id").select("order_id", "origin").distinct()
    per_order = o.join(buyers, "customer_id").join(origins, "order_id").groupBy(
        "order_id", route_id("origin", "destination").alias("unique_id"), "month").agg(
        F.count("*").alias("orders"), F.count_if("delivered").alias("delivered"), F.count_if("late").alias("late"))
    reviews = t.reviews.withColumns({c: clean_id(c) for c in ("review_id", "order_id")}).where("review_score is not null")
    reviews = reviews.dropDuplicates().groupBy("order_id").agg(F.count("*").alias("reviews"), F.sum("review_score").alias("score"))
    out = per_order.join(reviews, "order_id", "left").groupBy("unique_id", "month").agg(
        F.sum("orders").alias("n_orders"), F.sum("delivered").alias("n_delivered"), F.sum("late").alias("late"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("n_reviews"), F.sum("score").alias("score"))
    return out.select("unique_id", "month", "n_orders", "n_delivered",
                      F.when(F.col("n_delivered") > 0, F.col("late") / F.col("n_delivered")).alias("late_share"), "n_reviews",
                      F.when(F.col("n_reviews") > 0, F.col("score") / F.col("n_reviews")).alias("mean_score"))


# What a line can fail, in the order of the checks; the last one means that it counts in the weekly panel.
LINE_OUTCOMES = ["no_order", "status", "time", "no_destination", "no_origin", "kept"]


def judged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw order line with its number of ``copies`` and the ``outcome`` of the panel's checks.

    Where an id has several orders, buyers or sellers, the match that gets furthest decides. The orders are reduced to
    one row per id first, so the join never multiplies lines.
    """
    t = MarketplaceTables(spark, root)
    buyers = entity_regions(t.shoppers, "customer_id", "customer_zip_code_prefix").select("customer_id", F.lit(True).alias("buyer")).distinct()
    sellers = entity_regions(t.merchants, "seller_id", "seller_zip_code_prefix").select(
        F.col("seller_id").alias("__seller"), F.lit(True).alias("seller")).distinct()
    in_time = F.col("order_purchase_timestamp") < F.lit(PANEL_CUTOFF).cast("timestamp_ntz")
    o = t.purchases.select(clean_id("order_id").alias("__order"), clean_id("customer_id").alias("customer_id"),
                           F.col("order_status").isin(SHIPPED_STATUSES).alias("shipped"), in_time.alias("in_time"))
    passed = F.when(~F.col("shipped"), 1).when(~F.coalesce("in_time", F.lit(False)), 2).when(F.col("buyer").isNull(), 3).otherwise(4)
    o = o.where("__order is not null").join(buyers, "customer_id", "left").groupBy("__order").agg(F.max(passed).alias("passed"))
    lines = t.order_lines.groupBy(*t.order_lines.columns).agg(F.count("*").alias("copies"))
    j = lines.withColumns({"__order": clean_id("order_id"), "__seller": clean_id("seller_id")}).join(o, "__order", "left")
    j = j.join(sellers, "__seller", "left")
    reached = F.coalesce("passed", F.lit(0)) + F.when((F.col("passed") == 4) & F.col("seller"), 1).otherwise(0)
    return j.select(*t.order_lines.columns, "copies", F.element_at(F.array(*map(F.lit, LINE_OUTCOMES)), reached + 1).alias("outcome"))


def _line_totals(judged: DataFrame) -> DataFrame:
    """Lines, price and freight per outcome, with the further copies of a line under ``repeat``."""
    first = F.struct("outcome", F.lit(1).cast("long").alias("n"))
    again = F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("n"))
    rows = judged.select("price", "freight_value", F.explode(F.array(first, again)).alias("r")).where("r.n > 0")
    return rows.groupBy("r.outcome").agg(F.sum("r.n").alias("n_lines"), F.sum(F.col("price") * F.col("r.n")).alias("price"),
                                         F.sum(F.col("freight_value") * F.col("r.n")).alias("freight"))


def reconcile_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Account for every raw order line: kept in the weekly panel, a repeat, or lost at the first check it fails."""
    return _line_totals(judged_lines(spark, root))


def run_reconcile_order_lines(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the lines that fail a check to ``quarantine`` and the totals to ``line_account``; return the totals."""
    judged = materialize(judged_lines(spark, root))
    write_table(judged.where("outcome <> 'kept'").drop("copies"), f"{out_dir}/quarantine")
    write_table(_line_totals(judged).coalesce(1), f"{out_dir}/line_account")
    return spark.read.parquet(f"{out_dir}/line_account")


def late_order_risks(spark: SparkSession, root: str, planned_at: str = PANEL_CUTOFF) -> DataFrame:
    """Open orders on the planning date: promised date, routes, and the probability of no delivery by the promised date.

    Only what was known at ``planned_at`` is used: later approvals, handovers and deliveries count as not yet made. An order id
    with several rows takes the earliest of each time. ``routes`` are those on which the order's lines count in the weekly
    panel; the lines are joined to the open orders alone, a small share of all.
    """
    t = MarketplaceTables(spark, root)
    now = F.lit(planned_at).cast("timestamp_ntz")
    times = {"bought": "order_purchase_timestamp", "shipped": "order_delivered_carrier_date",
             "delivered": "order_delivered_customer_date", "promised": "order_estimated_delivery_date"}
    kept = t.purchases.where(F.col("order_status").isin(SHIPPED_STATUSES) & (F.col("order_purchase_timestamp") < now))
    orders = kept.groupBy(clean_id("order_id").alias("order_id")).agg(
        *(F.min(c).alias(name) for name, c in times.items()), F.collect_set(clean_id("customer_id")).alias("customers"))
    risks = materialize(late_risk(materialize(orders.where("order_id is not null")), now))

    buyers = entity_regions(t.shoppers, "customer_id", "customer_zip_code_prefix").withColumnRenamed("region_id", "destination")
    sellers = entity_regions(t.merchants, "seller_id", "seller_zip_code_prefix").withColumnRenamed("region_id", "origin")
    bound = risks.select("order_id", F.explode("customers").alias("customer_id")).join(buyers, "customer_id")
    lines = t.order_lines.select(clean_id("order_id").alias("order_id"), clean_id("seller_id").alias("seller_id"))
    routes = lines.join(bound, "order_id").join(sellers, "seller_id").groupBy("order_id").agg(
        F.sort_array(F.collect_set(route_id("origin", "destination"))).alias("routes"))
    no_routes = F.array().cast("array<string>")
    return risks.join(routes, "order_id", "left").select("order_id", "promised", F.coalesce("routes", no_routes).alias("routes"), "p_late")
