"""Pricing, revenue, profit and order-level facts.

Money is whole dollars for prices and exact cents for courier pay: pay per dispatch
is ``distance x rate`` rounded half away from zero to cents, and totals are exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import units_to_decimal
from tillroll.operators.cleaning import delivered_lines
from tillroll.operators.orders import has_change

SURCHARGE_TOPPING = "Mozzarella"
SURCHARGE_FEE = 1
EXTRA_FEE = 1
COURIER_RATE_PER_KM = Decimal("0.30")
CURRENCY = "$"


def priced_named_lines(lines: DataFrame, names: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines of named products with their base price, 0 without a price row."""
    return (
        lines.join(names.select("pizza_id", "pizza_name"), "pizza_id")
        .join(prices.select("pizza_id", "price"), "pizza_id", "left")
        .withColumn("base_price", F.coalesce(F.col("price"), F.lit(0)))
        .drop("price")
    )


def delivered_revenue(
    lines: DataFrame, deliveries: DataFrame, names: DataFrame, prices: DataFrame
) -> DataFrame:
    total = priced_named_lines(delivered_lines(lines, deliveries), names, prices).agg(
        F.coalesce(F.sum("base_price"), F.lit(0)).cast("long").alias("total")
    )
    return total.select(F.concat(F.lit(CURRENCY), F.col("total").cast("string")).alias("total_revenue"))


def surcharge_pricing(
    lines: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
    prices: DataFrame,
    topping: str = SURCHARGE_TOPPING,
    fee: int = SURCHARGE_FEE,
) -> DataFrame:
    """Per named line, delivered or not: base price plus a fee when the topping is an extra.

    Extras are compared with the few ids that have the topping's name, line by line.
    """
    rows = priced_named_lines(lines, names, prices)
    charged_ids = toppings.where(F.col("topping_name") == topping).agg(F.collect_set("topping_id")).scalar()
    has = F.coalesce(F.arrays_overlap("extra_ids", charged_ids), F.lit(False)).cast("int")
    return rows.select(
        "order_id",
        "pizza_name",
        F.col("base_price").cast("int").alias("base_price"),
        has.alias("has_cheese"),
        (F.col("base_price") + has * fee).cast("int").alias("total_price"),
    )


def revenue_with_extra_fees(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    prices: DataFrame,
    toppings: DataFrame,
    fee: int = EXTRA_FEE,
) -> DataFrame:
    """Delivered revenue when every named extra costs ``fee`` on top of the base price."""
    rows = priced_named_lines(delivered_lines(lines, deliveries), names, prices)
    extras = rows.select(F.explode("extra_ids").alias("topping_id")).join(toppings, "topping_id", "left_semi")
    none = F.lit(0).cast("long")
    parts = rows.agg(F.sum("base_price").cast("long").alias("base"), none.alias("extras")).union(
        extras.agg(none.alias("base"), (F.count(F.lit(1)) * fee).alias("extras"))
    )
    totals = parts.agg(
        F.coalesce(F.sum("base"), none).alias("base_revenue"), F.sum("extras").alias("extras_revenue")
    )
    return totals.withColumn("total_revenue", F.col("base_revenue") + F.col("extras_revenue"))


def courier_pay_cents(rate: Decimal = COURIER_RATE_PER_KM) -> Column:
    """Pay for one dispatch in cents: distance x rate, half away from zero; 0 without distance.

    Decimals hold any distance a courier can mistype, such as a phone number, up to 10^18 km; no
    total that the reports can state would hold more.
    """
    km = F.expr("try_cast(distance_km AS DECIMAL(28,10))")
    return F.coalesce(F.round(km * F.lit(rate) * F.lit(100), 0), F.lit(0)).cast("decimal(28,0)")


def net_profit(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    prices: DataFrame,
    rate: Decimal = COURIER_RATE_PER_KM,
) -> DataFrame:
    """Delivered sales at base prices minus courier pay, exact to the cent.

    Sales are summed per order first, then matched to each delivered dispatch row of
    that order; a delivered dispatch without named lines costs nothing.
    """
    sales = (
        priced_named_lines(lines, names, prices)
        .groupBy("order_id")
        .agg(F.sum("base_price").cast("long").alias("sales"))
    )
    done = deliveries.where("delivered").select("order_id", courier_pay_cents(rate).alias("pay"))
    per_dispatch = done.join(sales, "order_id").select(
        (F.col("sales") * 100 - F.col("pay")).alias("cents")
    )
    total = per_dispatch.agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    return total.select(units_to_decimal("cents", 2).alias("total_profit"))


def _order_lines(lines: DataFrame, names: DataFrame, prices: DataFrame) -> DataFrame:
    """Per order: customer, first time, size, changed lines and base revenue."""
    priced = lines.join(
        names.select("pizza_id", F.lit(True).alias("_named")), "pizza_id", "left"
    ).join(prices.select("pizza_id", "price"), "pizza_id", "left")
    line_price = F.when(F.col("_named"), F.coalesce(F.col("price"), F.lit(0))).otherwise(0)
    return priced.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("first_order_time"),
        F.count(F.lit(1)).alias("pizzas"),
        F.count_if(has_change()).alias("changed_pizzas"),
        F.count("_named").alias("named_pizzas"),
        F.sum(line_price).cast("long").alias("base_revenue"),
    )


def _order_dispatch(deliveries: DataFrame, rate: Decimal = COURIER_RATE_PER_KM) -> DataFrame:
    """Per order: whether dispatched, whether delivered, and courier pay in cents."""
    return deliveries.groupBy("order_id").agg(
        F.lit(True).alias("dispatched"),
        F.max(F.col("delivered").cast("int")).cast("boolean").alias("delivered"),
        F.sum(F.when(F.col("delivered"), courier_pay_cents(rate)).otherwise(0)).alias("pay_cents"),
    )


def order_facts(
    lines: DataFrame, deliveries: DataFrame, names: DataFrame, prices: DataFrame
) -> DataFrame:
    """One fact row per ordered order: size, timing, dispatch outcome and base revenue."""
    facts = _order_lines(lines, names, prices).join(_order_dispatch(deliveries), "order_id", "left")
    return facts.select(
        "order_id",
        "customer_id",
        "first_order_time",
        "pizzas",
        "changed_pizzas",
        F.coalesce(F.col("dispatched"), F.lit(False)).alias("dispatched"),
        F.coalesce(F.col("delivered"), F.lit(False)).alias("delivered"),
        "base_revenue",
    )


def daily_delivery_kpis(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    prices: DataFrame,
    rate: Decimal = COURIER_RATE_PER_KM,
) -> DataFrame:
    """Orders, pizzas, outcomes, revenue and courier pay per order day.

    Both facts are first reduced to one row per order, then joined and rolled up
    by day. As in ``net_profit``, couriers are paid for orders with a named product only.
    """
    orders = _order_lines(lines, names, prices).where(F.col("first_order_time").isNotNull())
    facts = orders.join(_order_dispatch(deliveries, rate), "order_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    return facts.groupBy(F.to_date("first_order_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pizzas").cast("long").alias("pizzas"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(F.col("dispatched") & ~delivered).alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("base_revenue"))), F.lit(0)).cast("long").alias("revenue"),
        units_to_decimal("coalesce(sum(CASE WHEN named_pizzas > 0 THEN pay_cents END), 0)", 2).alias("courier_pay"),
    )


def customer_delivered_revenue(
    lines: DataFrame, deliveries: DataFrame, names: DataFrame, prices: DataFrame
) -> DataFrame:
    """Per customer: delivered pizzas of named products and their base revenue."""
    return (
        priced_named_lines(delivered_lines(lines, deliveries), names, prices)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_pizzas"),
            F.sum("base_price").cast("long").alias("revenue"),
        )
    )
