"""Forecasts how many portions of each topping the kitchen will need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import delivered_lines
from tillroll.operators.couriers import week_start
from tillroll.operators.ingredients import topping_uses

# Weeks of the past that a forecast is learned from, and those that measure the latest level.
LEARN_WEEKS = 52
RECENT_WEEKS = 12
FORECAST_WEEKS = 26
# Standard errors by which the latest weeks must differ from the year to count as a new level.
CERTAINTY = 3.0


def weekly_topping_use(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Uses of each topping name in delivered pizzas per week of the order, where there were any."""
    done = delivered_lines(lines.where("order_time IS NOT NULL"), deliveries)
    week = week_start(F.to_date("order_time")).alias("week_start")
    return (
        topping_uses(done, recipes, week)
        .join(toppings.select("topping_id", "topping_name"), "topping_id")
        .groupBy("topping_name", "week_start")
        .agg(F.sum("n").cast("long").alias("used"))
    )


def learn_demand(weekly: DataFrame, toppings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected weekly uses of every topping name from ``cutoff`` on.

    That is its mean over the past year. If the latest weeks as a whole differ from the year by more than weeks
    usually vary, business has changed, and all toppings are scaled to the new level. Only weeks
    before ``cutoff`` count.
    """
    first = cutoff - dt.timedelta(weeks=LEARN_WEEKS)
    past = weekly.where(F.col("week_start").between(F.lit(first), F.lit(cutoff - dt.timedelta(days=1))))
    recent = F.col("week_start") >= F.lit(cutoff - dt.timedelta(weeks=RECENT_WEEKS))
    totals = past.groupBy("week_start").agg(F.sum("used").alias("used")).agg(
        F.avg("used").alias("usual"),
        F.coalesce(F.stddev("used"), F.lit(0.0)).alias("spread"),
        F.coalesce(F.sum(F.when(recent, F.col("used"))), F.lit(0)).alias("latest"),
    )
    change = F.col("latest") / RECENT_WEEKS / F.col("usual")
    noise = CERTAINTY * F.col("spread") / F.col("usual") / RECENT_WEEKS**0.5
    level = totals.select(F.when(F.abs(change - 1) > noise, change).otherwise(1.0)).scalar()
    uses = past.groupBy("topping_name").agg((F.sum("used") / LEARN_WEEKS).alias("mean"))
    names = toppings.select("topping_name").distinct()
    return names.join(uses, "topping_name", "left").select(
        "topping_name", F.coalesce(F.col("mean") * level, F.lit(0.0)).alias("estimated")
    )


def forecast_demand(model: DataFrame, weekly: DataFrame, cutoff: dt.date, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """``estimated`` and actually ``used`` portions of every topping name in each week from ``cutoff`` on."""
    starts = [cutoff + dt.timedelta(weeks=week) for week in range(weeks)]
    return (
        model.withColumn("week_start", F.explode(F.array(*map(F.lit, starts))))
        .join(weekly, ["topping_name", "week_start"], "left")
        .select("topping_name", "week_start", F.coalesce("used", F.lit(0).cast("long")).alias("used"), "estimated")
    )
