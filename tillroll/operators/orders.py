"""Order volume metrics over typed order lines and deliveries.

A line is delivered when its order has at least one delivered dispatch; the test is a
semi join, so repeated dispatches never multiply lines. Counts are aggregations with
map-side partial aggregation, which keeps a hot customer (the house account) from
piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import delivered_lines

CHANGED, UNCHANGED = "At least 1 Change", "No Change"
# Full English weekday name, capitalised, unpadded.
WEEKDAY_PATTERN = "EEEE"


def items_ordered(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count("order_id").alias("total_pizzas_ordered"))


def unique_orders(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("order_id").alias("unique_customer_orders"))


def deliveries_per_runner(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.where("delivered")
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("successful_orders"))
    )


def delivered_by_product(lines: DataFrame, deliveries: DataFrame, names: DataFrame) -> DataFrame:
    return (
        delivered_lines(lines, deliveries)
        .join(names.select("pizza_id", "pizza_name"), "pizza_id")
        .groupBy("pizza_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("delivered_pizzas"))
    )


def customer_product_mix(lines: DataFrame, names: DataFrame) -> DataFrame:
    return (
        lines.join(names.select("pizza_id", "pizza_name"), "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("total_pizza"))
    )


def largest_delivered_order(lines: DataFrame, deliveries: DataFrame, k: int = 1) -> DataFrame:
    """The k delivered orders with most lines; ties to the smaller order id."""
    return (
        delivered_lines(lines, deliveries)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("total_pizzas"))
        .orderBy(F.desc("total_pizzas"), F.asc("order_id"))
        .limit(k)
    )


def has_change():
    return (F.size("exclusion_ids") > 0) | (F.size("extra_ids") > 0)


def change_breakdown(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    flag = F.when(has_change(), CHANGED).otherwise(UNCHANGED)
    flagged = lines.select("order_id", "customer_id", flag.alias("change_flag"))
    return (
        delivered_lines(flagged, deliveries)
        .groupBy("customer_id", "change_flag")
        .agg(F.count(F.lit(1)).alias("total_pizzas"))
    )


def fully_customised_items(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    both = (F.size("exclusion_ids") > 0) & (F.size("extra_ids") > 0)
    return delivered_lines(lines, deliveries).agg(F.count_if(both).alias("total_pizzas"))


def hourly_volume(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(F.hour("order_time").alias("hours"))
        .agg(F.count(F.lit(1)).alias("total_pizzas"))
    )


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Lines per weekday name, listed by the earliest order time seen on each day."""
    return (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(F.date_format("order_time", WEEKDAY_PATTERN).alias("day"))
        .agg(F.count(F.lit(1)).alias("total_pizzas"), F.min("order_time").alias("_first"))
        .orderBy("_first")
        .select("day", "total_pizzas")
    )


def weekday_hour_volume(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per weekday and hour of day, for kitchen rosters."""
    return (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(
            F.date_format("order_time", WEEKDAY_PATTERN).alias("day"),
            F.hour("order_time").alias("hours"),
        )
        .agg(F.count(F.lit(1)).alias("total_pizzas"))
    )
