"""Dense, gap-free row numbers in a total order, computed in parallel.

A global ``row_number()`` window has no partition key and runs in a single task.
Here the rows are range-partitioned and sorted on the ordering, written to a scratch table
with their partition and position so that both passes below agree, counted per partition, and
numbered as (rows in earlier partitions) + (position in the partition). The per-partition counts table has one row per partition, a bound set
by the partition count, not the data, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import save_scratch

# Bits below the partition id in monotonically_increasing_id().
_PARTITION_SHIFT = 33


def assign_row_ids(
    df: DataFrame, order: list[Column], id_column: str = "unique_row_id", partitions: int | None = None
) -> DataFrame:
    """``df`` with ``id_column`` numbering rows 1..n in ``order``.

    Rows tied on every ordering expression get consecutive numbers in any order.
    The numbers do not depend on the input's partitioning or file order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = save_scratch(
        ordered.withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_column, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("long")
    )
    return numbered.select(id_column, *df.columns)


def line_order() -> list[Column]:
    """Order lines by time (NULL last), then order, customer, product and lists (NULL last)."""
    return [
        F.col(c).asc_nulls_last()
        for c in ("order_time", "order_id", "customer_id", "pizza_id", "exclusions", "extras")
    ]


def assign_line_ids(customer_orders: DataFrame) -> DataFrame:
    """Raw order lines numbered 1..n so identical lines stay distinguishable."""
    return assign_row_ids(customer_orders, line_order())
