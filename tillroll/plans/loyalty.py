"""Restaurant loyalty jobs over diner_sales, diner_menu and diner_members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import guests
from tillroll.operators import loyalty as ops
from tillroll.plans._inputs import DEFAULT_NAMESPACE, raw
from tillroll.sources.sinks import publish_table


def _smm(spark: SparkSession, d: str):
    return raw(spark, d, "diner_sales"), raw(spark, d, "diner_members"), raw(spark, d, "diner_menu")


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total spent per customer, every sale priced from the menu."""
    return ops.customer_spend(raw(spark, source_dir, "diner_sales"), raw(spark, source_dir, "diner_menu"))


def visit_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct purchase days per customer."""
    return ops.visit_days(raw(spark, source_dir, "diner_sales"))


def first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's first purchase, exactly one per customer."""
    return ops.first_purchase(raw(spark, source_dir, "diner_sales"), raw(spark, source_dir, "diner_menu"))


def top_product(spark: SparkSession, source_dir: str, k: int = 1) -> DataFrame:
    """Best-selling product names (top k)."""
    return ops.top_product(raw(spark, source_dir, "diner_sales"), raw(spark, source_dir, "diner_menu"), k)


def favourite_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's most bought products, ties kept."""
    return ops.favourite_products(raw(spark, source_dir, "diner_sales"), raw(spark, source_dir, "diner_menu"))


def first_purchase_after_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member purchases on the first visit strictly after joining."""
    s, m, menu = _smm(spark, source_dir)
    return ops.first_purchase_after_join(s, m, menu)


def first_purchase_after_join_inclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member purchases on the first visit on or after the join date."""
    s, m, menu = _smm(spark, source_dir)
    return ops.first_purchase_after_join(s, m, menu, inclusive=True)


def last_purchase_before_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member purchases on the last visit before joining."""
    s, m, menu = _smm(spark, source_dir)
    return ops.last_purchase_before_join(s, m, menu)


def pre_membership_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items and spend of each member before joining."""
    s, m, menu = _smm(spark, source_dir)
    return ops.pre_membership_spend(s, m, menu)


def loyalty_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points per customer, double on the bonus product."""
    return ops.loyalty_points(raw(spark, source_dir, "diner_sales"), raw(spark, source_dir, "diner_menu"))


def promo_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member points, double rate for the launch-week cohort."""
    s, m, menu = _smm(spark, source_dir)
    return ops.promo_points(s, m, menu)


def promo_points_first_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member points at the cutoff with double points in the first membership week."""
    s, m, menu = _smm(spark, source_dir)
    return ops.promo_points_first_week(s, m, menu)


def membership_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale flagged with membership at the time."""
    s, m, menu = _smm(spark, source_dir)
    return ops.membership_ledger(s, m, menu)


def ranked_membership_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger with member visits ranked among all visits."""
    s, m, menu = _smm(spark, source_dir)
    return ops.ranked_membership_ledger(s, m, menu)


def ranked_membership_ledger_members_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger with member visits ranked from the first member visit."""
    s, m, menu = _smm(spark, source_dir)
    return ops.ranked_membership_ledger_members_only(s, m, menu)


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One marketing profile per customer."""
    s, m, menu = _smm(spark, source_dir)
    return ops.customer_360(s, m, menu)


def approx_daily_diner_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per day."""
    return ops.approx_daily_customers(raw(spark, source_dir, "diner_sales"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first month who came back in later months."""
    return ops.customer_retention(raw(spark, source_dir, "diner_sales"))


def customer_register(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One row per real customer; publishes sales and enrolments under the merged code."""
    sales, members, _ = _smm(spark, source_dir)
    coded = sales.withColumn("customer_id", ops.customer_code()).withColumnRenamed("customer_id", "customer_code")
    publish_table(spark, coded, namespace, "coded_sales")
    register = publish_table(spark, ops.customer_register(sales, members), namespace, "customer_register")
    enrolled = register.where("join_date IS NOT NULL").select("customer_code", "join_date")
    publish_table(spark, enrolled, namespace, "coded_members")
    return register


def loyalty_programme_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and spending before joining, as a member and without membership."""
    return ops.loyalty_programme_effect(*_smm(spark, source_dir))


def product_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products for each member that customers with similar purchases buy."""
    return ops.product_suggestions(*_smm(spark, source_dir))


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who have stayed away much longer than they usually do."""
    return guests.lapsed_customers(raw(spark, source_dir, "diner_sales"))


def customer_code_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rare customer codes one typed character away from a much more frequent one."""
    return guests.customer_code_matches(raw(spark, source_dir, "diner_sales"), raw(spark, source_dir, "diner_members"))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by month, product and membership with every subtotal."""
    sales, members, menu = _smm(spark, source_dir)
    return guests.sales_cube(ops.membership_ledger(sales, members, menu))


def customers_of_any_period(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Different customers of every period of whole months.

    Publishes the daily summaries as ``daily_customers``, which answer any other period too.
    """
    summaries = guests.daily_summaries(raw(spark, source_dir, "diner_sales"))
    return guests.customers_of_month_ranges(publish_table(spark, summaries, namespace, "daily_customers"))
