"""Courier and customer-experience metrics over typed deliveries and lines.

Reported means are rounded from exact integer sums (seconds, or measures in
ten-thousandths) so that halves are decided exactly and the answer does not depend
on the order in which partial sums were combined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import (
    ratio_half_away,
    ratio_half_away_sql,
    ratio_half_even,
    seconds_between,
    to_units,
    units_to_decimal,
)
from tillroll.operators.cleaning import by_order
from tillroll.operators.profiling import earliest_order_times

# Courier sign-up weeks start on Fridays, counted from this anchor.
WEEK_ANCHOR = dt.date(2021, 1, 1)
# Scale at which measures are summed exactly: ten-thousandths of a km or minute.
MEASURE_SCALE = 4
SECONDS_PER_DAY = 86400
# Text shown for a pickup that never happened.
NO_PICKUP_TEXT = "00:00:00"


def week_start(date: Column, anchor: dt.date = WEEK_ANCHOR) -> Column:
    """First day of a date's week, which is a multiple of 7 days from the anchor."""
    return F.date_sub(date, F.pmod(F.datediff(date, F.lit(anchor)), F.lit(7)))


def weekly_signups(runners: DataFrame, anchor: dt.date = WEEK_ANCHOR) -> DataFrame:
    """Sign-ups per week."""
    week = week_start(F.col("registration_date"), anchor)
    return runners.groupBy(week.alias("calendar_week")).agg(
        F.count(F.lit(1)).alias("total_runners")
    )


def speed(distance: Column | str = "distance_km", duration: Column | str = "duration_min") -> Column:
    """Kilometres per hour; NULL when an input is NULL or the duration is 0."""
    d = F.col(distance) if isinstance(distance, str) else distance
    m = F.col(duration) if isinstance(duration, str) else duration
    return F.when(m != 0, d / (m / 60))


def pickup_waits(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Seconds from an order's earliest order time to a courier's earliest pickup of it.

    One row per (runner_id, order_id) among dispatches with a pickup time whose order
    has a timed line. Both sides are aggregated before the join.
    """
    pickups = (
        deliveries.where(F.col("pickup_ts").isNotNull())
        .groupBy("runner_id", "order_id")
        .agg(F.min("pickup_ts").alias("pickup_ts"))
    )
    ordered = earliest_order_times(lines).where(F.col("earliest_order_time").isNotNull())
    return pickups.join(ordered, "order_id").select(
        "runner_id",
        "order_id",
        seconds_between("earliest_order_time", "pickup_ts").alias("wait_seconds"),
    )


def avg_pickup_time(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per courier, the mean of per-order pickup minutes, each rounded to 2 places.

    Per-order minutes are rounded half away from zero to hundredths, averaged and
    rounded again, all in exact integer hundredths.
    """
    hundredths = ratio_half_away("wait_seconds * 100", "60")
    per_runner = (
        pickup_waits(lines, deliveries)
        .groupBy("runner_id")
        .agg(F.sum(hundredths).alias("s"), F.count(F.lit(1)).alias("n"))
    )
    return per_runner.select(
        "runner_id",
        units_to_decimal(ratio_half_away_sql("s", "n"), 2).alias("avg_pickup_time_mins"),
    )


def prep_time_detail(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every line with each dispatch of its order and the pickup time as text."""
    return lines.join(deliveries, "order_id").select(
        "order_id",
        "pizza_id",
        "order_time",
        "runner_id",
        F.coalesce(F.col("pickup_ts").cast("string"), F.lit(NO_PICKUP_TEXT)).alias(
            "pickup_time"
        ),
    )


def order_prep_times(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per qualifying order: number of lines and seconds from order to first pickup.

    An order qualifies with a delivered, picked-up dispatch and a timed line.
    """
    picked = (
        deliveries.where(F.col("delivered") & F.col("pickup_ts").isNotNull())
        .groupBy("order_id")
        .agg(F.min("pickup_ts").alias("pickup_ts"))
    )
    orders = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("first_time")
    )
    return (
        orders.where(F.col("first_time").isNotNull())
        .join(picked, "order_id")
        .select(
            "order_id",
            "pizzas",
            seconds_between("first_time", "pickup_ts").alias("prep_seconds"),
        )
    )


def prep_time_by_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders and mean preparation minutes (2 places, half away) per order size."""
    per_size = (
        order_prep_times(lines, deliveries)
        .groupBy("pizzas")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("prep_seconds").alias("s"))
    )
    hundredths = ratio_half_away_sql("s * 100", "orders * 60")
    return per_size.select("pizzas", "orders", units_to_decimal(hundredths, 2).alias("avg_prep_minutes"))


def prep_time_size_fit(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Least-squares line of preparation minutes against pizzas per order."""
    minutes = F.col("prep_seconds") / 60
    size = F.col("pizzas").cast("double")
    return order_prep_times(lines, deliveries).agg(
        F.regr_slope(minutes, size).alias("slope"),
        F.regr_intercept(minutes, size).alias("intercept"),
        F.regr_r2(minutes, size).alias("r2"),
        F.count(F.lit(1)).alias("n_orders"),
    )


# Fit quality below which no relationship between size and preparation is claimed.
MIN_R2_FOR_TREND = 0.1


def prep_time_relationship_verdict(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Whether larger orders take longer to prepare, with the evidence behind it."""
    fit = prep_time_size_fit(lines, deliveries)
    verdict = (
        F.when(F.col("n_orders") < 3, "not enough orders to judge")
        .when(
            (F.col("slope") > 0) & (F.col("r2") >= MIN_R2_FOR_TREND),
            F.format_string("yes: each extra pizza adds about %.1f minutes of preparation", "slope"),
        )
        .when(
            (F.col("slope") < 0) & (F.col("r2") >= MIN_R2_FOR_TREND),
            F.format_string("no: larger orders are ready %.1f minutes sooner per pizza", F.abs("slope")),
        )
        .otherwise("no clear relationship between order size and preparation time")
    )
    return fit.select("slope", "intercept", "r2", "n_orders", verdict.alias("verdict"))


def avg_distance_per_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean distance per customer over (line, dispatch) pairs, cancellations as 0.

    Rounded half to even from exact sums and rendered as e.g. '12 km'.
    """
    km = "CASE WHEN delivered THEN coalesce(distance_km, CAST(0 AS DOUBLE)) ELSE CAST(0 AS DOUBLE) END"
    per_customer = (
        by_order(lines.select("order_id", "customer_id"))
        .join(deliveries.select("order_id", "delivered", "distance_km"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum(to_units(km, MEASURE_SCALE)).alias("s"), F.count(F.lit(1)).alias("n"))
    )
    whole = ratio_half_even("s", f"n * {10**MEASURE_SCALE}")
    return per_customer.select("customer_id", F.concat(whole.cast("string"), F.lit(" km")).alias("avg_distance"))


def avg_distance_per_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean distance of each customer's delivered orders, each dispatch counted once."""
    customers = lines.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id").distinct()
    done = deliveries.where(F.col("delivered") & F.col("distance_km").isNotNull())
    return (
        done.select("order_id", "distance_km")
        .join(customers, "order_id")
        .groupBy("customer_id")
        .agg(F.avg("distance_km").alias("avg_distance_km"), F.count(F.lit(1)).alias("deliveries"))
    )


def _clock(seconds: Column) -> Column:
    return F.format_string(
        "%02d:%02d:%02d",
        F.call_function("div", seconds, F.lit(3600)),
        F.pmod(F.call_function("div", seconds, F.lit(60)), F.lit(60)),
        F.pmod(seconds, F.lit(60)),
    )


def delivery_time_spread(deliveries: DataFrame) -> DataFrame:
    """Latest and earliest clock time deliveries ended, wrapping at midnight, and the gap."""
    ts = F.col("pickup_ts")
    second_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    ends = F.pmod(
        second_of_day + F.floor(F.col("duration_min") * 60).cast("long"), F.lit(SECONDS_PER_DAY)
    )
    spread = (
        deliveries.where(ts.isNotNull() & F.col("duration_min").isNotNull())
        .select(ends.alias("end_s"))
        .agg(F.max("end_s").alias("hi"), F.min("end_s").alias("lo"))
    )
    return spread.select(
        _clock(F.col("hi")).alias("latest_delivery_time"),
        _clock(F.col("lo")).alias("earliest_delivery_time"),
        _clock(F.col("hi") - F.col("lo")).alias("difference_time"),
    )


def delivery_duration_range(deliveries: DataFrame) -> DataFrame:
    spread = (
        deliveries.where(F.col("delivered") & F.col("duration_min").isNotNull())
        .agg(F.max("duration_min").alias("hi"), F.min("duration_min").alias("lo"))
    )
    return spread.select(
        F.col("hi").alias("longest_minutes"),
        F.col("lo").alias("shortest_minutes"),
        (F.col("hi") - F.col("lo")).alias("difference_minutes"),
    )


def _labelled(value: Column, suffix: str) -> Column:
    return F.when(value.isNotNull(), F.concat(value.cast("string"), F.lit(suffix)))


def runner_speed(deliveries: DataFrame) -> DataFrame:
    """Per courier: mean distance, duration and speed as labelled text.

    Distance and minutes are rounded half to even, hours half away from zero to two
    places, all from exact sums; speed is the rounded mean of per-delivery speeds.
    """
    done = deliveries.where("delivered")
    agg = done.groupBy("runner_id").agg(
        F.sum(to_units("distance_km", MEASURE_SCALE)).alias("dist_s"),
        F.count("distance_km").alias("dist_n"),
        F.sum(to_units("duration_min", MEASURE_SCALE)).alias("dur_s"),
        F.count("duration_min").alias("dur_n"),
        F.avg(speed()).alias("speed"),
    )
    unit = 10**MEASURE_SCALE
    km = ratio_half_even("dist_s", f"dist_n * {unit}")
    minutes = ratio_half_even("dur_s", f"dur_n * {unit}")
    hours = ratio_half_away("dur_s * 100", f"dur_n * {unit * 60}")
    hours_text = F.format_string(
        "%d.%02d", F.call_function("div", hours, F.lit(100)), F.pmod(hours, F.lit(100))
    )
    return agg.select(
        "runner_id",
        _labelled(F.when(F.col("dist_n") > 0, km), " km").alias("distance_km"),
        _labelled(F.when(F.col("dur_n") > 0, minutes), " minutes").alias("duration_in_minutes"),
        _labelled(F.when(F.col("dur_n") > 0, hours_text), " hours").alias("duration_in_hours"),
        _labelled(F.bround("speed", 0).cast("long"), " km").alias("avg_speed_kmph"),
    )


def delivery_speeds(deliveries: DataFrame) -> DataFrame:
    return deliveries.where("delivered").select(
        "runner_id", "order_id", "distance_km", "duration_min", speed().alias("speed_kmph")
    )


# A courier's speed trend is reported per 30 days of deliveries.
TREND_DAYS = 30


def _day_number(c: str) -> Column:
    """A wall-clock ``timestamp_ntz`` as fractional days since 1970-01-01, free of time zones."""
    t = F.col(c)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.unix_date(F.to_date(t)) + seconds / SECONDS_PER_DAY


def speed_trend_verdict(deliveries: DataFrame, min_r2: float = MIN_R2_FOR_TREND) -> DataFrame:
    """Trend of each courier's delivery speed over time, as a slope and a verdict.

    Speed is regressed on the pickup time in days, a plain aggregation per courier;
    no courier's deliveries are sorted in one task.
    """
    rows = deliveries.where("delivered").select(
        "runner_id",
        speed().alias("kmph"),
        _day_number("pickup_ts").alias("day"),
    )
    fit = rows.groupBy("runner_id").agg(
        F.count("kmph").alias("deliveries"),
        F.avg("kmph").alias("avg_speed_kmph"),
        (F.regr_slope("kmph", "day") * TREND_DAYS).alias("kmph_change_per_30_days"),
        F.regr_r2("kmph", "day").alias("r2"),
    )
    trend = (
        F.when(F.col("deliveries") < 3, "not enough deliveries")
        .when((F.col("r2") >= min_r2) & (F.col("kmph_change_per_30_days") > 0), "getting faster")
        .when((F.col("r2") >= min_r2) & (F.col("kmph_change_per_30_days") < 0), "getting slower")
        .otherwise("no clear trend")
    )
    return fit.withColumn("verdict", trend)


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    agg = deliveries.groupBy("runner_id").agg(
        F.count_if("delivered").alias("successful_delivery_count"),
        F.count(F.lit(1)).alias("total_count"),
    )
    return agg.withColumn(
        "successful_delivery_percentage",
        F.col("successful_delivery_count") * 100.0 / F.col("total_count"),
    )


def runner_scorecard(
    runners: DataFrame, lines: DataFrame, deliveries: DataFrame, ratings: DataFrame
) -> DataFrame:
    """One review row per registered courier: volume, success, pickup wait, speed, rating.

    Each measure is aggregated per courier on its own and the small per-courier
    results are joined to the courier table.
    """
    volume = deliveries.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("dispatches"),
        F.count_if("delivered").alias("delivered"),
        F.avg(F.when(F.col("delivered"), speed())).alias("avg_speed_kmph"),
    )
    waits = (
        pickup_waits(lines, deliveries)
        .groupBy("runner_id")
        .agg(F.avg(F.col("wait_seconds") / 60).alias("avg_pickup_minutes"))
    )
    rated = ratings.groupBy("runner_id").agg(
        F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating")
    )
    card = (
        runners.select("runner_id", "registration_date")
        .join(volume, "runner_id", "left")
        .join(waits, "runner_id", "left")
        .join(rated, "runner_id", "left")
    )
    dispatches = F.coalesce(F.col("dispatches"), F.lit(0))
    delivered = F.coalesce(F.col("delivered"), F.lit(0))
    return card.select(
        "runner_id",
        "registration_date",
        dispatches.cast("long").alias("dispatches"),
        delivered.cast("long").alias("delivered"),
        F.when(dispatches > 0, delivered * 100.0 / dispatches).alias("success_pct"),
        "avg_pickup_minutes",
        "avg_speed_kmph",
        F.coalesce(F.col("ratings"), F.lit(0)).cast("long").alias("ratings"),
        "avg_rating",
    )


def approx_duration_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile duration per courier, in bounded memory."""
    done = deliveries.where(F.col("delivered") & F.col("duration_min").isNotNull())
    q = F.percentile_approx("duration_min", [0.5, 0.9], accuracy)
    return done.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"), q.alias("q")
    ).select(
        "runner_id",
        "deliveries",
        F.col("q")[0].alias("approx_median_min"),
        F.col("q")[1].alias("approx_p90_min"),
    )


def runner_weekly_deliveries(deliveries: DataFrame, anchor: dt.date = WEEK_ANCHOR) -> DataFrame:
    """Delivered dispatches per courier and Friday-start pickup week.

    Weeks are those of ``weekly_signups``; dispatches without a pickup time are left
    out. One row per (courier, week) with deliveries.
    """
    week = week_start(F.to_date("pickup_ts"), anchor)
    return (
        deliveries.where(F.col("delivered") & F.col("pickup_ts").isNotNull())
        .groupBy("runner_id", week.alias("calendar_week"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count("distance_km").alias("with_distance"),
        )
    )
