"""Courier ratings: validation rules, quarantine, summaries and stand-in ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Validation rules, in report order.
RULES = (
    "null_rating_id",
    "null_order_id",
    "null_runner_id",
    "rating_out_of_range",
    "bad_rating_date",
    "duplicate_rating_id",
)
RATING_MIN, RATING_MAX = 1, 5
RATING_DATE_FORMAT = "dd-MM-yyyy"
RATING_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def parse_rating_date(c: str = "rating_date") -> Column:
    """Day-first 'dd-MM-yyyy' text as a date; NULL for other spellings or impossible dates."""
    col = F.col(c)
    return F.when(col.rlike(RATING_DATE_PATTERN), F.try_to_date(col, RATING_DATE_FORMAT))


def flag_ratings(runner_ratings: DataFrame) -> DataFrame:
    """Every submitted rating with ``violations``: the rules it breaks (empty if none).

    A rating id counts as repeated when it occurs more than once in the whole input;
    every row of a repeated id breaks the rule. Ids are counted by an aggregation
    (partial counts collapse an id repeated many times before the shuffle) and the
    repeated ones are joined back; rows without an id skip the join, so they never
    gather in one task.
    """
    repeated = (
        runner_ratings.where(F.col("rating_id").isNotNull())
        .groupBy("rating_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    with_id = runner_ratings.where(F.col("rating_id").isNotNull()).join(repeated, "rating_id", "left")
    without_id = runner_ratings.where(F.col("rating_id").isNull()).withColumn(
        "_copies", F.lit(None).cast("long")
    )
    rows = with_id.unionByName(without_id)
    parsed = parse_rating_date()
    broken = {
        "null_rating_id": F.col("rating_id").isNull(),
        "null_order_id": F.col("order_id").isNull(),
        "null_runner_id": F.col("runner_id").isNull(),
        "rating_out_of_range": F.col("rating").isNotNull()
        & ~F.col("rating").between(RATING_MIN, RATING_MAX),
        "bad_rating_date": F.col("rating_date").isNotNull() & parsed.isNull(),
        "duplicate_rating_id": F.coalesce(F.col("_copies") > 1, F.lit(False)),
    }
    violations = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in broken.items()]),
        lambda r: r.isNotNull(),
    )
    return rows.select(
        "rating_id",
        "order_id",
        "runner_id",
        "rating",
        "rating_date",
        parsed.alias("parsed_rating_date"),
        violations.alias("violations"),
    )


def accepted_ratings(flagged: DataFrame) -> DataFrame:
    """Ratings that pass every rule, with the date parsed."""
    return flagged.where(F.size("violations") == 0).select(
        "rating_id", "order_id", "runner_id", "rating", F.col("parsed_rating_date").alias("rating_date")
    )


def quarantined_ratings(flagged: DataFrame) -> DataFrame:
    """Ratings that break at least one rule, raw values kept, with the rules broken."""
    return flagged.where(F.size("violations") > 0).select(
        "rating_id", "order_id", "runner_id", "rating", "rating_date", "violations"
    )


def validated_ratings(runner_ratings: DataFrame) -> DataFrame:
    return accepted_ratings(flag_ratings(runner_ratings))


def violation_counts(flagged: DataFrame) -> DataFrame:
    """Rows breaking each rule; all rules listed, zero counts kept."""
    row = flagged.agg(
        *[F.count_if(F.array_contains("violations", rule)).alias(rule) for rule in RULES]
    )
    return row.unpivot([], list(RULES), "rule", "violations").select(
        "rule", F.col("violations").cast("long")
    )


def rating_violations(runner_ratings: DataFrame) -> DataFrame:
    return violation_counts(flag_ratings(runner_ratings))


def runner_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per courier: number of ratings, their mean and how many were 1 or 2."""
    return ratings.groupBy("runner_id").agg(
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating").isin(1, 2)).alias("low_ratings"),
    )


def ratings_for_delivered_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One stand-in rating per successful order, valid under every rule.

    The courier is the smallest runner id among the order's delivered dispatches;
    the rating date is the day of the order's earliest order time. The rating is a
    deterministic 1-5 value derived from the order id, and the order id, unique per
    row, serves as the rating id. Orders whose delivered dispatches name no courier
    cannot be rated validly and are left out.
    """
    couriers = (
        deliveries.where("delivered")
        .groupBy("order_id")
        .agg(F.min("runner_id").alias("runner_id"))
        .where(F.col("runner_id").isNotNull())
    )
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("first_time"))
    return couriers.join(orders, "order_id").select(
        F.col("order_id").alias("rating_id"),
        "order_id",
        "runner_id",
        (F.pmod(F.xxhash64("order_id"), F.lit(RATING_MAX)) + 1).cast("int").alias("rating"),
        F.to_date("first_time").alias("rating_date"),
    )


def orders_without_courier(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Successful orders none of whose delivered dispatches names a courier."""
    couriers = deliveries.where("delivered").groupBy("order_id").agg(F.max("runner_id").alias("runner_id"))
    return couriers.where("runner_id IS NULL").select("order_id").join(lines, "order_id", "left_semi")
