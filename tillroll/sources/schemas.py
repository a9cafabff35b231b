"""Declared schemas of the raw source tables, exactly as the sources deliver them."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DINER_SALES = _schema(
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("product_id", T.IntegerType()),
)
DINER_MENU = _schema(
    ("product_id", T.IntegerType()),
    ("product_name", T.StringType()),
    ("price", T.IntegerType()),
)
DINER_MEMBERS = _schema(
    ("customer_id", T.StringType()),
    ("join_date", T.DateType()),
)
CUSTOMER_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("pizza_id", T.IntegerType()),
    ("exclusions", T.StringType()),
    ("extras", T.StringType()),
    ("order_time", T.TimestampNTZType()),
)
RUNNER_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("pickup_time", T.StringType()),
    ("distance", T.StringType()),
    ("duration", T.StringType()),
    ("cancellation", T.StringType()),
)
RUNNERS = _schema(
    ("runner_id", T.LongType()),
    ("registration_date", T.DateType()),
)
RUNNER_RATINGS = _schema(
    ("rating_id", T.LongType()),
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("rating", T.IntegerType()),
    ("rating_date", T.StringType()),
)
PIZZA_NAMES = _schema(
    ("pizza_id", T.IntegerType()),
    ("pizza_name", T.StringType()),
)
PIZZA_RECIPES = _schema(
    ("pizza_id", T.IntegerType()),
    ("toppings", T.StringType()),
)
PIZZA_TOPPINGS = _schema(
    ("topping_id", T.IntegerType()),
    ("topping_name", T.StringType()),
)
PIZZA_PRICES = _schema(
    ("pizza_id", T.IntegerType()),
    ("price", T.IntegerType()),
)

# Every raw source table, by the name of its file.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "diner_sales": DINER_SALES,
    "diner_menu": DINER_MENU,
    "diner_members": DINER_MEMBERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "runner_ratings": RUNNER_RATINGS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "pizza_prices": PIZZA_PRICES,
}

# Typed forms produced by cleaning.
CLEAN_LINES = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("pizza_id", T.IntegerType()),
    ("exclusion_ids", T.ArrayType(T.IntegerType())),
    ("extra_ids", T.ArrayType(T.IntegerType())),
    ("order_time", T.TimestampNTZType()),
)
CLEAN_DELIVERIES = _schema(
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("pickup_ts", T.TimestampNTZType()),
    ("distance_km", T.DoubleType()),
    ("duration_min", T.DoubleType()),
    ("delivered", T.BooleanType()),
    ("cancellation_reason", T.StringType()),
)
VALID_RATINGS = _schema(
    ("rating_id", T.LongType()),
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("rating", T.IntegerType()),
    ("rating_date", T.DateType()),
)
