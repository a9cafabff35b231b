"""Restaurant guests: any period's customers, lapsed regulars, mistyped codes and sales totals."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.loyalty import customer_code

# Sketches of 2^14 registers estimate numbers of customers to within about 1%.
LOG2_REGISTERS = 14
# A customer has lapsed after this many times the usual gap, known from this many visits.
LAPSE_FACTOR = 3
MIN_VISITS = 4
# A code may be a slip for one with this many times its sales.
TYPO_FACTOR = 20


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One row per day with a sketch of its customers and the number of sales.

    Summaries of several batches may be kept together: two rows of one day add up, so new or
    late sales never need the earlier ones to be read again.
    """
    return (
        sales.where("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(F.hll_sketch_agg("customer_id", LOG2_REGISTERS).alias("customers"), F.count(F.lit(1)).alias("sales_rows"))
    )


def _merged(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.hll_union_agg("customers").alias("customers"), F.sum("sales_rows").alias("sales_rows")
    )


def _estimated(merged: DataFrame, *keys: str) -> DataFrame:
    customers = F.hll_sketch_estimate("customers").cast("double")
    return merged.select(*keys, customers.alias("approx_customers"), "sales_rows")


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Different customers and sales from ``first`` to ``last``, both included, in one row.

    A period without sales has no customers.
    """
    days = summaries.where(F.col("order_date").between(F.lit(first), F.lit(last)))
    return _estimated(_merged(days)).select(
        F.coalesce("approx_customers", F.lit(0.0)).alias("approx_customers"),
        F.coalesce("sales_rows", F.lit(0)).alias("sales_rows"),
    )


def customers_of_month_ranges(summaries: DataFrame) -> DataFrame:
    """Different customers and sales of every period of whole months that starts and ends with sales."""
    months = _merged(summaries, F.trunc("order_date", "month").alias("month"))
    span = summaries.agg(F.trunc(F.min("order_date"), "month").alias("earliest"), F.trunc(F.max("order_date"), "month").alias("latest"))
    earliest, latest = span.select("earliest").scalar(), span.select("latest").scalar()
    month = F.expr("INTERVAL 1 MONTH")
    # Each month is part of all periods that start no later and end no earlier.
    periods = months.withColumn("from_month", F.explode(F.sequence(earliest, F.col("month"), month))).withColumn(
        "to_month", F.explode(F.sequence(F.col("month"), latest, month))
    )
    for end in ("from_month", "to_month"):
        periods = periods.join(months.select(F.col("month").alias(end)), end, "left_semi")
    return _estimated(_merged(periods, "from_month", "to_month"), "from_month", "to_month")


def lapsed_customers(sales: DataFrame, factor: int = LAPSE_FACTOR, min_visits: int = MIN_VISITS) -> DataFrame:
    """Customers who have stayed away for more than ``factor`` times their median gap between visits.

    Sales are reduced to one row per customer and day before any customer's rows meet.
    """
    days = sales.where("order_date IS NOT NULL").select(customer_code().alias("customer_code"), "order_date").distinct()
    before = F.lag("order_date").over(Window.partitionBy("customer_code").orderBy("order_date"))
    today = sales.agg(F.max("order_date")).scalar()
    return (
        days.withColumn("gap", F.datediff("order_date", before))
        .groupBy("customer_code")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.max("order_date").alias("last_visit"),
            F.median("gap").alias("usual_gap_days"),
        )
        .withColumn("days_away", F.datediff(today, "last_visit"))
        .where((F.col("visits") >= min_visits) & (F.col("days_away") > factor * F.col("usual_gap_days")))
    )


def sales_cube(ledger: DataFrame) -> DataFrame:
    """Items, customers and amount by month, product and membership, with every subtotal.

    The ledger is first reduced to one row per customer and finest group. All rows of a customer
    then lie together, so the eight ways to group count each customer once without moving rows again.
    """
    columns = {"month": "month", "product_name": "product", "member": "member"}
    finest = (
        ledger.withColumn("month", F.trunc("order_date", "month"))
        .groupBy(*columns, "customer_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("amount"))
    )
    ways = [
        F.struct(
            F.lit("+".join(columns[c] for c in way) or "all").alias("grouped_by"),
            *(F.when(F.lit(c in way), F.col(c)).alias(c) for c in columns),
        )
        for n in range(len(columns) + 1)
        for way in combinations(columns, n)
    ]
    groups = ["grouped_by", *columns]
    # A fixed number: Spark would merge parts by their size before each row becomes eight.
    parts = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        finest.repartition(parts, "customer_id")
        .select("customer_id", "items", "amount", F.inline(F.array(*ways)))
        .groupBy("customer_id", *groups)
        .agg(F.sum("items").alias("items"), F.sum("amount").alias("amount"))
        .groupBy(*groups)
        .agg(
            F.sum("items").alias("items"),
            F.count("customer_id").alias("customers"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"),
        )
    )


def _typing_keys(shorter: str, longer: str) -> str:
    """Keys of a code that it shares with exactly the codes one typed character away.

    Leaving out the character at one place gives the same rest for codes that differ there.
    A code with one character less equals a rest as a whole: ``shorter`` marks what this side
    offers as the shorter of two codes, ``longer`` what it offers as the longer one.
    """
    rests = (
        "transform(filter(sequence(1, length(code)), i -> i BETWEEN 1 AND length(code)), "
        "i -> struct(cast(i AS string) AS kind, concat(left(code, i - 1), substr(code, i + 1)) AS text))"
    )
    return (
        f"concat({rests}, array(struct('{shorter}' AS kind, code AS text)), "
        f"array_distinct(transform({rests}, r -> struct('{longer}' AS kind, r.text AS text))))"
    )


def customer_code_matches(sales: DataFrame, members: DataFrame, factor: int = TYPO_FACTOR) -> DataFrame:
    """Customer codes that may be slips for a code with at least ``factor`` times their sales.

    The two codes differ by one inserted, left out or replaced character. Codes of members are
    real and never count as slips. ``shared_days`` is on how many days both codes bought: a slip
    at the till often splits one visit. Codes meet on what is left without one character, so a
    code is compared only with its near ones.
    """
    coded = sales.withColumn("code", customer_code())
    days = coded.groupBy("code", "order_date").agg(F.count(F.lit(1)).alias("n"))
    codes = days.groupBy("code").agg(F.sum("n").alias("n"))
    slips = codes.join(members.select(customer_code().alias("code")), "code", "left_anti")
    slips = slips.select(
        F.col("code").alias("customer_code"), F.col("n").alias("sales_rows"), F.explode(F.expr(_typing_keys("-", "+"))).alias("key")
    )
    likely = codes.select(
        F.col("code").alias("likely_code"), F.col("n").alias("likely_sales_rows"), F.explode(F.expr(_typing_keys("+", "-"))).alias("key")
    )
    pairs = slips.join(likely, "key").where(F.col("likely_sales_rows") >= factor * F.col("sales_rows")).drop("key")
    slip_days = days.select(F.col("code").alias("customer_code"), "order_date")
    likely_days = days.select(F.col("code").alias("likely_code"), "order_date", F.lit(1).alias("shared"))
    return (
        pairs.join(slip_days, "customer_code")
        .join(likely_days, ["likely_code", "order_date"], "left")
        .groupBy("customer_code", "sales_rows", "likely_code", "likely_sales_rows")
        .agg(F.count("shared").alias("shared_days"))
    )
