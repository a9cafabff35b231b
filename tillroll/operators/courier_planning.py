"""Planning of courier work: pay statements, deliveries under way, and expected delivery times."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import seconds_between_sql
from tillroll.functions.text import without_zone
from tillroll.operators.couriers import SECONDS_PER_DAY, week_start
from tillroll.operators.pricing import COURIER_RATE_PER_KM

# Minutes that a delivery counts as under way at most, some 19,000 years.
MAX_MINUTES = 1e10
# Distances from this many kilometres on are estimated together.
MAX_KM_BAND = 200
# Deliveries that a distance needs for an estimate of its own.
MIN_BAND_DELIVERIES = 20
# A courier who picks up nothing for longer than this has ended the shift.
SHIFT_GAP = dt.timedelta(hours=3)
# Claims above this many times the customer's usual distance are looked into, if that is known
# from enough deliveries. The house account orders for many addresses.
CLAIM_FACTOR = 2
MIN_CLAIMS = 5
HOUSE_ACCOUNT = 7000000000


def pay_statements(
    deliveries: DataFrame, runners: DataFrame, rate: Decimal = COURIER_RATE_PER_KM
) -> DataFrame:
    """Pay per registered courier and pickup week, at ``rate`` per kilometre.

    Distances are summed as decimals and the pay is rounded once, halves away from zero.
    Deliveries without a distance earn nothing until someone settles them.
    """
    km = F.sum(F.expr("try_cast(distance_km AS DECIMAL(24,10))")).cast("decimal(30,10)")
    return (
        deliveries.where(F.col("delivered") & F.col("pickup_ts").isNotNull())
        .groupBy("runner_id", week_start(F.to_date("pickup_ts")).alias("pay_week"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("distance_km").isNull()).alias("unmeasured"),
            F.coalesce(km, F.lit(0).cast("decimal(30,10)")).alias("km"),
        )
        .join(runners, "runner_id", "left_semi")
        .select(
            "runner_id",
            "pay_week",
            "deliveries",
            "unmeasured",
            F.col("km").cast("double").alias("distance_km"),
            F.round(F.col("km") * F.lit(rate), 2).cast("decimal(18,2)").alias("pay"),
        )
    )


def unpayable_deliveries(deliveries: DataFrame, runners: DataFrame) -> DataFrame:
    """Deliveries that ``pay_statements`` leaves out, each with its ``reason``."""
    done = deliveries.where("delivered")
    untimed = done.where("pickup_ts IS NULL").withColumn("reason", F.lit("no pickup time"))
    unknown = done.where("pickup_ts IS NOT NULL").join(runners, "runner_id", "left_anti")
    return untimed.unionByName(unknown.withColumn("reason", F.lit("courier not registered")))


def peak_deliveries_under_way(deliveries: DataFrame) -> DataFrame:
    """The most deliveries under way at the same time per day, and when that was first so.

    Pickups and arrivals are counted per second, which leaves at most 86,400 rows of a day to
    sort. What is under way at midnight is added up from the changes of whole days.
    """
    pickup = F.expr(seconds_between_sql("TIMESTAMP_NTZ '1970-01-01 00:00:00'", "pickup_ts"))
    # Pickups are whole seconds, so an arrival within a second counts from the next one on.
    # The limit, thousands of years, keeps mistyped durations within range.
    minutes = F.least("duration_min", F.lit(MAX_MINUTES)).cast("decimal(18,6)")
    seconds = F.ceil(minutes * 60).cast("long")
    busy = deliveries.where(F.col("delivered") & F.col("pickup_ts").isNotNull() & (F.col("duration_min") > 0))
    started = busy.groupBy(pickup.alias("second")).agg(F.count(F.lit(1)).alias("started"))
    ended = busy.groupBy((pickup + seconds).alias("second")).agg(F.count(F.lit(1)).alias("ended"))
    changes = (
        started.join(ended, "second", "full")
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("started", "ended")})
        .withColumn("change", F.col("started") - F.col("ended"))
        .withColumn("day", F.floor(F.col("second") / SECONDS_PER_DAY))
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    midnight = changes.groupBy("day").agg(F.sum("change").alias("change"))
    midnight = midnight.select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    under_way = (
        changes.withColumn("so_far", so_far)
        .where("started > 0")
        .join(midnight, "day")
        .withColumn("under_way", F.col("before") + F.col("so_far"))
    )
    date = F.date_add(F.lit(dt.date(1970, 1, 1)), F.col("day").cast("int"))
    peak = F.max(F.struct("under_way", (-F.col("second")).alias("earliest")))
    time = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, -peak.earliest)")
    return (
        under_way.groupBy(date.alias("pickup_date"))
        .agg(F.sum("started").alias("deliveries"), peak.alias("peak"))
        .select("pickup_date", "deliveries", F.col("peak.under_way").alias("peak_under_way"), time.alias("peak_time"))
    )


def _joined_shifts(spells: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Spells of work of the same ``keys`` put together where no gap is too long."""
    in_order = Window.partitionBy(*keys).orderBy("first_pickup", "last_pickup")
    pause = F.col("first_pickup") - F.lag("last_pickup").over(in_order)
    starts = F.coalesce(pause > F.lit(gap), F.lit(True)).cast("int")
    return (
        spells.withColumn("starts", starts)
        .withColumn("shift", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "shift")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            *[F.sum(c).alias(c) for c in ("deliveries", "distance_km", "delivery_min")],
        )
        .drop("shift")
    )


def courier_shifts(deliveries: DataFrame, gap: dt.timedelta = SHIFT_GAP) -> DataFrame:
    """Each courier's deliveries grouped into shifts, which end when no pickup follows within ``gap``.

    Pickups are first added up per moment and joined within each day, so that a courier's whole history
    meets as a few rows per day.
    """
    done = deliveries.where("delivered AND runner_id IS NOT NULL AND pickup_ts IS NOT NULL")
    moments = done.groupBy("runner_id", F.col("pickup_ts").alias("first_pickup")).agg(
        F.max("pickup_ts").alias("last_pickup"),
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("delivery_min"),
    )
    daily = _joined_shifts(moments.withColumn("day", F.to_date("first_pickup")), ["runner_id", "day"], gap)
    return _joined_shifts(daily.drop("day"), ["runner_id"], gap)


def distance_claims(lines: DataFrame, deliveries: DataFrame, rate: Decimal = COURIER_RATE_PER_KM) -> DataFrame:
    """Deliveries claimed at more than ``CLAIM_FACTOR`` times the median distance to the same customer.

    An order's customer is the smallest one its lines name. Distances are compared by their
    decimal digits, so one that is exactly at the limit is not above it.
    """
    customers = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    claims = (
        deliveries.where("delivered AND distance_km IS NOT NULL")
        .select("order_id", "runner_id", "distance_km")
        .join(customers.where(F.col("customer_id") != HOUSE_ACCOUNT), "order_id")
    )
    # The two middle distances, which are the same one where their number is odd.
    middle = "percentile_disc(0.5) WITHIN GROUP (ORDER BY distance_km{})"
    usual = (
        claims.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.expr(middle.format("")).alias("low"), F.expr(middle.format(" DESC")).alias("high"))
        .where(F.col("claims") >= MIN_CLAIMS)
    )
    digits = "CAST({} AS DECIMAL(38, 10))".format
    return (
        claims.join(usual, "customer_id")
        .where(f"2 * {digits('distance_km')} > {CLAIM_FACTOR} * ({digits('low')} + {digits('high')})")
        .withColumn("usual_km", F.expr(f"({digits('low')} + {digits('high')}) / 2").cast("double"))
        .select(
            "order_id", "runner_id", "customer_id", "distance_km", "usual_km",
            ((F.col("distance_km") - F.col("usual_km")) * F.lit(float(rate))).alias("excess_pay"),
        )
    )


def _km_band(km: str = "distance_km") -> Column:
    return F.least(F.floor(km), F.lit(MAX_KM_BAND)).cast("int")


def learn_delivery_times(deliveries: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Median minutes of the deliveries picked up before ``cutoff``, per whole kilometre.

    The row without ``km_band`` is the median of them all. Long distances share a band, so the
    model stays small whatever couriers type.
    """
    known = deliveries.where(
        F.col("delivered") & (F.col("pickup_ts") < without_zone(cutoff)) & F.col("duration_min").isNotNull()
    )
    median = F.percentile_approx("duration_min", 0.5, 10_000).alias("median_min")
    counted = F.count(F.lit(1)).alias("deliveries")
    banded = known.where("distance_km IS NOT NULL").groupBy(_km_band().alias("km_band")).agg(median, counted)
    every = known.agg(median, counted).select(F.lit(None).cast("int").alias("km_band"), "median_min", "deliveries")
    return banded.where(F.col("deliveries") >= MIN_BAND_DELIVERIES).unionByName(every)


def estimate_delivery_times(deliveries: DataFrame, model: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Deliveries picked up at or after ``cutoff`` with the minutes the model expects.

    A distance that is missing or that the model has hardly seen gets the overall median.
    """
    overall = model.where("km_band IS NULL").first()
    usual = (overall and overall.median_min) or 0.0
    later = deliveries.where(F.col("delivered") & (F.col("pickup_ts") >= without_zone(cutoff)))
    return (
        later.withColumn("km_band", _km_band())
        .join(model.select("km_band", "median_min"), "km_band", "left")
        .select(
            "order_id", "runner_id", "pickup_ts", "distance_km", "duration_min",
            F.coalesce("median_min", F.lit(usual)).alias("estimated_min"),
        )
    )
