"""Joined delivery reports: customer, courier, rating, timings, speed and pizzas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio_half_away, seconds_between_sql
from tillroll.operators.couriers import speed

REPORT_COLUMNS = [
    "customer_id",
    "order_id",
    "runner_id",
    "rating",
    "order_time",
    "pickup_ts",
    "duration_mins",
    "distance_km",
    "time_to_pickup_mins",
    "avg_speed_kmph",
    "total_pizzas",
]


def _timings(df: DataFrame) -> DataFrame:
    seconds = seconds_between_sql("order_time", "pickup_ts")
    return df.withColumns(
        {
            "time_to_pickup_mins": ratio_half_away(seconds, "60").cast("int"),
            "avg_speed_kmph": F.bround(speed("distance_km", "duration_mins"), 0).try_cast("int"),
        }
    )


def delivery_report(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Delivered lines with their dispatch and ratings, grouped on the report's columns.

    Lines, dispatches and ratings are all joined on order_id, so one hash
    partitioning by order serves the joins and the grouping, whose keys include it.
    """
    done = deliveries.where("delivered").select(
        "order_id", "runner_id", "pickup_ts", F.col("duration_min").alias("duration_mins"), "distance_km"
    )
    rows = (
        lines.select("order_id", "customer_id", "pizza_id", "order_time")
        .join(done, "order_id")
        .join(ratings.select("order_id", "rating"), "order_id", "left")
    )
    grouped = rows.groupBy(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_ts", "duration_mins", "distance_km"
    ).agg(F.count_distinct("pizza_id").alias("total_pizzas"))
    return _timings(grouped).select(*REPORT_COLUMNS)


def delivery_report_per_order(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivered dispatch of an order with lines, per rating of the order."""
    per_order = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("total_pizzas"),
    )
    done = deliveries.where("delivered").select(
        "order_id", "runner_id", "pickup_ts", F.col("duration_min").alias("duration_mins"), "distance_km"
    )
    rows = done.join(per_order, "order_id").join(ratings.select("order_id", "rating"), "order_id", "left")
    return _timings(rows).select(*REPORT_COLUMNS)
