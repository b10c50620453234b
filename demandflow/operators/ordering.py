"""Ordering helpers that keep a total order distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list, name: str = "rn", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1-based position of each row in the total ``order``, without a single-task window.

    Rows are range-partitioned by ``order``, numbered within each partition,
    and shifted by the row counts of all earlier partitions (a table with one
    row per partition). ``order`` must be a total order (break ties explicitly).
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id())
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__c"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__c").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return local.join(F.broadcast(offsets.select("__pid", "__off")), "__pid").withColumn(
        name, F.col("__off") + F.col("__local")).drop("__pid", "__local", "__off")
