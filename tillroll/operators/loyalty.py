"""Restaurant customer and loyalty analytics over sales, menu and members.

Customer ids are compared exactly as stored. Identical sales rows are separate
purchases and always count. Work is arranged so that a very large customer (the
walk-in account, or any member with a huge share of sales) never lands whole in one
task: per-customer results are aggregations with map-side partial aggregation, join dates
are met on the customer and, for very large ones, a part of their sales, and "rows on the
first/last date" are found by aggregating the date and joining back on (customer, date)
rather than by sorting each customer's rows in a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Loyalty scheme constants: points per dollar, the bonus product and its multiplier.
POINTS_PER_DOLLAR = 10
BONUS_PRODUCT = "nigiri set"
BONUS_MULTIPLIER = 2
# Promotion as first run: members who joined in the launch week earn double.
PROMO_COHORT_START = dt.date(2021, 1, 1)
PROMO_COHORT_END = dt.date(2021, 1, 7)
PROMO_RATE, BASE_RATE = 20, 10
# Promotion as intended: the first membership week earns double, up to a cutoff.
FIRST_WEEK_DAYS = 7
FIRST_WEEK_CUTOFF = dt.date(2021, 1, 31)

MEMBER, NOT_MEMBER = "Y", "N"
# Sales of one customer that meet the join date in one task; those of larger customers are spread.
SALES_PER_PART = 2_000
# Products suggested to a member at most.
SUGGESTIONS = 3

SALE_COLUMNS = ["customer_id", "order_date", "product_id", "product_name"]


def join_dates(members: DataFrame) -> DataFrame:
    """Each member's join date: the earliest non-NULL join_date of the customer id."""
    return (
        members.where(F.col("join_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
    )


def large_accounts(sales: DataFrame) -> DataFrame:
    """Customers with more than ``SALES_PER_PART`` sales and in how many parts these are taken."""
    rows = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > SALES_PER_PART)
    return rows.select("customer_id", F.ceil(F.col("_rows") / SALES_PER_PART).cast("int").alias("_parts"))


def join_dates_by_part(members: DataFrame, large: DataFrame) -> DataFrame:
    """Join dates with ``_part``: one row per member, for large accounts one per part."""
    last = F.coalesce("_parts", F.lit(1)) - 1
    return (
        join_dates(members)
        .join(F.broadcast(large), "customer_id", "left")
        .select("customer_id", "join_date", F.explode(F.sequence(F.lit(0), last)).alias("_part"))
    )


def with_join_date(sales: DataFrame, members: DataFrame, how: str = "inner") -> DataFrame:
    """Sales with their customer's join date.

    The sales of a large account meet the join date in several parts, which depend on date and
    product. Only such an account's join date is copied, once for each part.
    """
    large = large_accounts(sales)
    part = F.pmod(F.xxhash64("order_date", "product_id"), F.coalesce("_parts", F.lit(1))).cast("int")
    parted = sales.join(F.broadcast(large), "customer_id", "left").withColumn("_part", part).drop("_parts")
    return parted.join(join_dates_by_part(members, large), ["customer_id", "_part"], how).drop("_part")


def priced_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales with product name and price; NULL for products without a menu row."""
    return sales.join(menu.select("product_id", "product_name", "price"), "product_id", "left")


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    return (
        priced_sales(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("long").alias("total_amount"))
    )


def visit_days(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("total_visiting_days")
    )


# A sale's rank for "first purchase": the day in the high bits, then the product id
# offset to be non-negative, with a missing product after every real one.
_PRODUCT_BITS = 33
_PRODUCT_OFFSET = 2**31
_NO_PRODUCT = 2**32


def _first_sale_key():
    product = F.coalesce(F.col("product_id").cast("long") + _PRODUCT_OFFSET, F.lit(_NO_PRODUCT))
    return F.shiftleft(F.unix_date("order_date").cast("long"), _PRODUCT_BITS) + product


def first_purchase(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """One earliest sale per customer; ties to the smallest product id, NULL last.

    The (date, product) order is packed into one long so the per-customer minimum
    is a hash aggregation with partial aggregation, not a sort of all sales.
    """
    first = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(_first_sale_key()).alias("k"))
    )
    product = F.col("k").bitwiseAND(F.lit(2**_PRODUCT_BITS - 1))
    decoded = first.select(
        "customer_id",
        F.date_from_unix_date(F.shiftright("k", _PRODUCT_BITS).cast("int")).alias("order_date"),
        F.when(product != _NO_PRODUCT, (product - _PRODUCT_OFFSET).cast("int")).alias("product_id"),
    )
    return decoded.join(menu.select("product_id", "product_name"), "product_id", "left").select(
        *SALE_COLUMNS
    )


def top_product(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The k best-selling product names by number of sales; ties by name (binary)."""
    return (
        sales.join(menu.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("total_count"))
        .orderBy(F.desc("total_count"), F.asc("product_name"))
        .limit(k)
    )


def favourite_products(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought product ids, keeping ties.

    Counting per (customer, product) comes first, so the window only ranks a
    customer's distinct products, never their raw sales.
    """
    counts = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )
    best = F.max("total_count").over(Window.partitionBy("customer_id"))
    top = counts.withColumn("_best", best).where(F.col("total_count") == F.col("_best"))
    return top.join(menu.select("product_id", "product_name"), "product_id", "left").select(
        "customer_id", "product_id", "product_name", "total_count"
    )


def _sales_on_edge_date(
    sales: DataFrame, members: DataFrame, menu: DataFrame, keep, pick
) -> DataFrame:
    """Every member sale on the earliest/latest qualifying date, duplicates kept."""
    member_sales = with_join_date(sales, members).where(keep)
    edge = member_sales.groupBy("customer_id").agg(pick("order_date").alias("order_date"))
    return (
        member_sales.join(edge, ["customer_id", "order_date"])
        .join(menu.select("product_id", "product_name"), "product_id", "left")
        .select(*SALE_COLUMNS)
    )


def first_purchase_after_join(
    sales: DataFrame, members: DataFrame, menu: DataFrame, inclusive: bool = False
) -> DataFrame:
    """Sales on each member's first visit after joining (on or after when ``inclusive``)."""
    later = (
        F.col("order_date") >= F.col("join_date")
        if inclusive
        else F.col("order_date") > F.col("join_date")
    )
    return _sales_on_edge_date(sales, members, menu, later, F.min)


def last_purchase_before_join(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales on each member's last visit strictly before joining."""
    return _sales_on_edge_date(
        sales, members, menu, F.col("order_date") < F.col("join_date"), F.max
    )


def pre_membership_spend(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and spend of each member strictly before joining, on-menu products only."""
    return (
        with_join_date(sales, members)
        .where(F.col("order_date") < F.col("join_date"))
        .join(menu.select("product_id", "price"), "product_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_items"),
            F.sum("price").cast("long").alias("total_amount_spent"),
        )
    )


def loyalty_points(
    sales: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_PER_DOLLAR,
    bonus_product: str = BONUS_PRODUCT,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Points per customer: price x rate, times the multiplier on the bonus product."""
    factor = F.when(F.col("product_name") == bonus_product, rate * multiplier).otherwise(rate)
    return (
        priced_sales(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum(F.col("price") * factor).cast("long").alias("total_points"))
    )


def promo_points(
    sales: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    cohort_start: dt.date = PROMO_COHORT_START,
    cohort_end: dt.date = PROMO_COHORT_END,
    promo_rate: int = PROMO_RATE,
    base_rate: int = BASE_RATE,
) -> DataFrame:
    """Member points at the promotion rate when the join date is in the launch week.

    As first run, the rate depends only on when the member joined, applies to all of
    their on-menu sales whatever the date, and has no product bonus.
    """
    in_cohort = F.col("join_date").between(F.lit(cohort_start), F.lit(cohort_end))
    return (
        with_join_date(sales, members)
        .join(menu.select("product_id", "price"), "product_id")
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("price") * F.when(in_cohort, promo_rate).otherwise(base_rate))
            .cast("long")
            .alias("total_points")
        )
    )


def promo_points_first_week(
    sales: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    cutoff: dt.date = FIRST_WEEK_CUTOFF,
    bonus_product: str = BONUS_PRODUCT,
    rate: int = POINTS_PER_DOLLAR,
    multiplier: int = BONUS_MULTIPLIER,
    week_days: int = FIRST_WEEK_DAYS,
) -> DataFrame:
    """Member points at a cutoff when the first membership week earns double on everything.

    A sale earns double if it falls from the join date to join date + 6 days, or is
    the bonus product; the two never stack. Sales before joining count at the base rate.
    """
    first_week = F.col("order_date").between(
        F.col("join_date"), F.date_add("join_date", week_days - 1)
    )
    doubled = first_week | (F.col("product_name") == bonus_product)
    return (
        sales.where(F.col("order_date") <= F.lit(cutoff))
        .transform(with_join_date, members)
        .join(menu.select("product_id", "product_name", "price"), "product_id")
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("price") * F.when(doubled, rate * multiplier).otherwise(rate))
            .cast("long")
            .alias("total_points")
        )
    )


def membership_ledger(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Every sale with product, price and 'Y' when on or after the customer's join date."""
    is_member = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    return (
        priced_sales(with_join_date(sales, members, "left"), menu)
        .select(
            "customer_id",
            "order_date",
            "product_id",
            "product_name",
            "price",
            F.when(is_member, MEMBER).otherwise(NOT_MEMBER).alias("member"),
        )
    )


def _visit_ranks(days: DataFrame) -> DataFrame:
    """Dense rank of each distinct (customer, date) among the customer's dates.

    The window sorts distinct visit days, at most one row per customer per day, so a
    customer's partition stays small however many items they buy.
    """
    w = Window.partitionBy("customer_id").orderBy("order_date")
    return days.withColumn("ranking", F.dense_rank().over(w).cast("long"))


def _rank_member_rows(ledger: DataFrame, ranks: DataFrame) -> DataFrame:
    ranked = ledger.join(ranks, ["customer_id", "order_date"], "left")
    return ranked.select(
        "customer_id",
        "order_date",
        "product_id",
        "product_name",
        "price",
        "member",
        F.when(F.col("member") == MEMBER, F.col("ranking")).alias("ranking"),
    )


def ranked_membership_ledger(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Ledger with member rows ranked among all of the customer's visit days."""
    days = sales.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    return _rank_member_rows(membership_ledger(sales, members, menu), _visit_ranks(days))


def ranked_membership_ledger_members_only(
    sales: DataFrame, members: DataFrame, menu: DataFrame
) -> DataFrame:
    """Ledger with member rows ranked from 1 at the first visit as a member."""
    days = (
        with_join_date(sales, members)
        .where(F.col("order_date") >= F.col("join_date"))
        .select("customer_id", "order_date")
        .distinct()
    )
    return _rank_member_rows(membership_ledger(sales, members, menu), _visit_ranks(days))


def customer_360(
    sales: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_PER_DOLLAR,
    bonus_product: str = BONUS_PRODUCT,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """One marketing profile row per customer, in a single aggregation pass."""
    factor = F.when(F.col("product_name") == bonus_product, rate * multiplier).otherwise(rate)
    as_member = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    rows = priced_sales(with_join_date(sales, members, "left"), menu)
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("items_bought"),
        F.sum("price").cast("long").alias("total_amount"),
        F.count_distinct("order_date").alias("total_visiting_days"),
        F.sum(F.col("price") * factor).cast("long").alias("total_points"),
        F.min("join_date").alias("join_date"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.coalesce(F.sum(F.when(as_member, F.col("price"))), F.lit(0))
        .cast("long")
        .alias("member_amount"),
    )


def approx_daily_customers(sales: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct customers per day (a HyperLogLog sketch) and exact rows per day.

    2^14 buckets keep the relative error under 1% on most days.
    """
    customers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_buckets))
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.coalesce(customers, F.lit(0)).cast("double").alias("approx_customers"),
            F.count(F.lit(1)).alias("sales_rows"),
        )
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """How many of the customers who first came in a month came back in each later month.

    Sales are reduced to one row per customer and month before anything is joined. Every month
    up to the latest sale has a row, also those in which nobody of a cohort came.
    """
    month = F.trunc("order_date", "month").alias("month")
    visits = sales.where(F.col("order_date").isNotNull()).select("customer_id", month).distinct()
    cohorts = visits.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    # Customer ids may be NULL; such sales are one customer's.
    matched = visits.withColumnRenamed("customer_id", "_id").join(
        cohorts, F.col("_id").eqNullSafe(F.col("customer_id"))
    )
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    active = matched.groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    latest = visits.agg(F.max("month")).scalar()
    span = F.months_between(latest, F.col("cohort_month")).cast("int")
    every = sizes.withColumn("_span", span).withColumn("months_later", F.explode(F.sequence(F.lit(0), F.col("_span"))))
    came = F.coalesce("active_customers", F.lit(0).cast("long"))
    return every.join(active, ["cohort_month", "months_later"], "left").select(
        "cohort_month",
        "months_later",
        "cohort_customers",
        came.alias("active_customers"),
        (F.lit(100.0) * came / F.col("cohort_customers")).alias("retention_pct"),
    )


def customer_code(c: str = "customer_id") -> Column:
    """A customer id without the case and outer spaces that differ by how it was typed."""
    return F.lower(F.trim(c))


def customer_register(sales: DataFrame, members: DataFrame) -> DataFrame:
    """One row per real customer, spelling variants of sales and enrolments merged.

    Rows are counted per spelling first, so a customer with very many sales reaches the merge
    as a few rows.
    """
    no_date = F.lit(None).cast("date")
    bought = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        no_date.alias("joined"),
    )
    enrolled = members.groupBy("customer_id").agg(
        F.lit(0).cast("long").alias("rows"),
        no_date.alias("first"),
        no_date.alias("last"),
        F.min("join_date").alias("joined"),
    )
    return (
        bought.unionByName(enrolled)
        .groupBy(customer_code().alias("customer_code"))
        .agg(
            F.count_distinct("customer_id").alias("spellings"),
            F.sum("rows").alias("sales_rows"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
            F.min("joined").alias("join_date"),
        )
    )


def loyalty_programme_effect(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Visits and spending before joining, as a member and without membership.

    Every customer's days between the first and the last sale of all belong to one of the three
    phases. Sales are added up per customer and day before they meet the join dates.
    """
    dated = sales.where(F.col("order_date").isNotNull())
    start, end = dated.agg(F.min("order_date"), F.max("order_date")).first()
    visits = (
        priced_sales(dated, menu)
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("items"), F.sum(F.coalesce("price", F.lit(0))).alias("amount"))
        .join(join_dates(members), "customer_id", "left")
    )
    joined = F.col("join_date")
    phase = F.when(joined.isNull(), "never").when(F.col("order_date") < joined, "before").otherwise("member")
    spent = visits.groupBy(phase.alias("phase")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("items").alias("items"), F.sum("amount").alias("amount")
    )
    whole = F.datediff(F.lit(end), F.lit(start)) + 1
    before = F.greatest(F.lit(0), F.least(F.datediff("join_date", F.lit(start)), whole))
    days = F.when(joined.isNull(), F.create_map(F.lit("never"), whole)).otherwise(
        F.create_map(F.lit("before"), before, F.lit("member"), whole - before)
    )
    lived = (
        visits.select("customer_id", "join_date")
        .distinct()
        .select(F.explode(days).alias("phase", "days"))
        .where("days > 0")
        .groupBy("phase")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("days").alias("customer_days"))
    )
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("visits", "items", "amount")}
    return (
        lived.join(spent, "phase", "left")
        .withColumns(counts)
        .withColumn("amount_per_visit", F.try_divide("amount", "visits"))
        .withColumn("visits_per_30_days", 30 * F.col("visits") / F.col("customer_days"))
    )


def product_suggestions(
    sales: DataFrame, members: DataFrame, menu: DataFrame, k: int = SUGGESTIONS
) -> DataFrame:
    """Up to ``k`` menu products per member that customers with similar purchases buy.

    Two products are alike by the share of their buyers that they have in common (cosine). A
    customer's products are at most the menu, and customers with the same products are counted
    together before any two products meet, so work grows with the different baskets. Only the
    pairs of menu products go to every task; baskets stay where they were counted.
    """
    names = menu.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    baskets = (
        sales.join(names.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    )
    sizes = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("customers"))
    bought = sizes.withColumn("product", F.explode("basket"))
    buyers = bought.groupBy("product").agg(F.sum("customers").alias("buyers"))
    both = (
        bought.withColumn("other", F.explode("basket"))
        .where("product <> other")
        .groupBy("product", "other")
        .agg(F.sum("customers").alias("both"))
    )
    alike = (
        both.join(buyers, "product")
        .join(buyers.select(F.col("product").alias("other"), F.col("buyers").alias("other_buyers")), "other")
        .select("product", "other", (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("likeness"))
    )
    best = Window.partitionBy("basket").orderBy(F.col("score").desc(), "product_id")
    suggested = (
        bought.join(F.broadcast(alike), "product")
        .where(~F.array_contains("basket", F.col("other")))
        .groupBy("basket", F.col("other").alias("product_id"))
        .agg(F.round(F.sum("likeness"), 6).alias("score"))
        .where("score > 0")
        .withColumn("suggestion_rank", F.row_number().over(best))
        .where(F.col("suggestion_rank") <= k)
        .join(names, "product_id")
    )
    return (
        baskets.join(join_dates(members), "customer_id", "left_semi")
        .join(suggested, "basket")
        .select("customer_id", "suggestion_rank", "product_id", "product_name", "score")
    )
