"""The risk that an order under way misses its promised date."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Times are told apart by quarters of a day.
STEP_SECONDS = 6 * 3600

PROGRESS = ["left", "log_left", "on_way", "left_on_way", "log_left_on_way", "days_on_way", "days_waiting"]


def _steps(start: str, end: Column) -> Column:
    return F.floor(F.timestamp_diff("SECOND", F.col(start), end) / STEP_SECONDS)


def order_state(at: Column) -> list[Column]:
    """What is known of an order at the time ``at``, in quarters of a day: ``to_go`` to its promised date, whether the carrier has it
    (``on_way``), and how long it has been in that state (``so_far``)."""
    on_way = F.coalesce(F.col("shipped") < at, F.lit(False))
    return [F.floor(F.timestamp_diff("SECOND", at, F.col("promised")) / STEP_SECONDS).alias("to_go"), on_way.cast("int").alias("on_way"),
            F.when(on_way, _steps("shipped", at)).otherwise(_steps("bought", at)).alias("so_far")]


def with_progress(states: DataFrame) -> DataFrame:
    """Adds ``progress``, the vector of a model's inputs, to rows of ``order_state``."""
    left, days = (F.col("to_go") + 0.5) * STEP_SECONDS / 86400, F.col("so_far") * STEP_SECONDS / 86400
    inputs = states.withColumns({
        "left": left, "log_left": F.log1p(left), "left_on_way": left * F.col("on_way"), "log_left_on_way": F.log1p(left) * F.col("on_way"),
        "days_on_way": days * F.col("on_way"), "days_waiting": days * (1 - F.col("on_way"))})
    return VectorAssembler(inputCols=PROGRESS, outputCol="progress").transform(inputs).drop(*(c for c in PROGRESS if c != "on_way"))


def past_states(orders: DataFrame, now: Column, settled_days: int) -> DataFrame:
    """How often orders in each state were late in the end: ``to_go, on_way, so_far, late, weight``.

    Every delivered order is looked at on each midnight on which it was under way and not yet late. Orders bought in the last
    ``settled_days`` days are left out: of these, only the quick ones have been delivered, and they would make every
    order look quick. The states are counted, so the result grows with the length of deliveries, not with the orders.
    """
    done = orders.where((F.col("delivered") < now) & (F.col("bought") < now - F.make_dt_interval(F.lit(settled_days))))
    first, last = F.date_add(F.to_date("bought"), 1), F.to_date(F.least("delivered", "promised"))
    nights = done.where(first <= last).withColumn("at", F.explode(F.sequence(first, last))).withColumn("at", F.col("at").cast("timestamp_ntz"))
    late = (F.col("delivered") > F.col("promised")).cast("double").alias("late")
    return nights.where("at < delivered").select(*order_state(F.col("at")), late).groupBy("to_go", "on_way", "so_far", "late").agg(
        F.count("*").cast("double").alias("weight"))


def late_risk(orders: DataFrame, now: Column, settled_days: int = 60) -> DataFrame:
    """Open orders with ``p_late``, the probability that they are not delivered by their promised date.

    ``orders`` has one row per order with the times ``bought, shipped, delivered, promised``; times at or after ``now`` are taken
    as unknown. An order is open without a time of delivery. Its risk is 1 once the promised date has passed. Before, a logistic
    regression over the states of past orders gives it. Half a late and half a timely order are added to them, so
    that there is a risk even where no order has been delivered, or none late.
    """
    known = orders.withColumns({c: F.when(F.col(c) < now, F.col(c)) for c in ("shipped", "delivered")})
    added = orders.sparkSession.createDataFrame(
        [(0, 0, 0, late, 0.5) for late in (0.0, 1.0)], "to_go bigint, on_way int, so_far bigint, late double, weight double")
    # Few rows: one sorted partition sums them in the same order each time.
    states = past_states(known, now, settled_days).unionByName(added).repartition(1).sortWithinPartitions("to_go", "on_way", "so_far", "late")
    model = LogisticRegression(featuresCol="progress", labelCol="late", weightCol="weight").fit(with_progress(states))
    still_open = known.where("delivered is null")
    due = still_open.select("*", *order_state(now)).withColumn("overdue", F.col("promised") < now).withColumn(
        "to_go", F.greatest("to_go", F.lit(0)))
    risk = model.setProbabilityCol("risk").transform(with_progress(due))
    p = F.when(F.col("overdue"), 1.0).otherwise(vector_to_array("risk")[1])
    return risk.select(*orders.columns, p.alias("p_late"))
