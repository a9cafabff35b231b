"""Cleaning: raw order lines and courier dispatches into typed tables.

All cleaning is a single projection (plus one de-duplication for dispatches), so it
never shuffles order lines and keeps one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import (
    is_missing_sql,
    is_raw_missing_sql,
    measure_digits_sql,
    parse_id_list,
    parse_measure_sql,
)
from tillroll.operators.maintenance import fill_missing, migrate_column

# Sentinel text the original cleaned dispatch table uses in place of missing values.
NOT_APPLICABLE = "Not Applicable"
MIDNIGHT_TEXT = "00:00:00"
ZERO_ID_LIST = "0"

# Pickup times are written 'yyyy-MM-dd HH:mm:ss'.
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def clean_order_lines(customer_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order lines: topping-id lists parsed to ``array<int>``.

    One row per input row; identical rows are separate pizzas and are kept. Each list
    column is cleaned on its own value; missing lists are empty arrays. Columns named
    in ``keep`` (such as a line id) are carried along in front.
    """
    return customer_orders.select(
        *keep,
        "order_id",
        "customer_id",
        "pizza_id",
        parse_id_list("exclusions").alias("exclusion_ids"),
        parse_id_list("extras").alias("extra_ids"),
        "order_time",
    )


def parse_pickup_sql(c: str = "pickup_time") -> str:
    """Pickup text as ``timestamp_ntz``; NULL when missing or not a real time."""
    return f"CASE WHEN rlike(trim({c}), '{PICKUP_PATTERN}') THEN try_cast(trim({c}) AS timestamp_ntz) END"


def _present_measure_sql(c: str) -> str:
    return f"CASE WHEN NOT {is_missing_sql(c)} THEN {parse_measure_sql(c)} END"


def clean_dispatches(runner_orders: DataFrame) -> DataFrame:
    """Typed dispatches from their text, one row per input row.

    Missing text is NULL or trims to '', 'null' or 'nan' in any case. ``delivered`` is true
    exactly when the cancellation is missing; the reason is kept raw otherwise. Enough where
    it only matters whether an order was delivered, as repeated dispatches don't change that.
    """
    delivered = is_missing_sql("cancellation")
    return runner_orders.selectExpr(
        "order_id",
        "runner_id",
        f"{parse_pickup_sql()} AS pickup_ts",
        f"{_present_measure_sql('distance')} AS distance_km",
        f"{_present_measure_sql('duration')} AS duration_min",
        f"{delivered} AS delivered",
        f"CASE WHEN NOT {delivered} THEN cancellation END AS cancellation_reason",
    )


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Typed dispatches, each once.

    A dispatch sent twice arrives as identical rows; those collapse to one. Identical rows
    meet by order, so that joins on the order need no further shuffle.
    """
    return clean_dispatches(runner_orders.repartition("order_id").dropDuplicates())


def clean_deliveries_as_written(runner_orders: DataFrame) -> DataFrame:
    """Dispatches cleaned with sentinel values for consumers of the original table.

    Missing means NULL, '' or 'null' exactly. Missing pickups read '00:00:00',
    missing cancellations 'Not Applicable', missing measures 0. Present measures keep
    their digits and dots (of the trimmed text) read as a number, NULL if that fails.
    """
    def measure(c: str) -> str:
        digits = measure_digits_sql(f"trim({c})")
        return f"CASE WHEN {is_raw_missing_sql(c)} THEN CAST(0 AS DOUBLE) ELSE try_cast({digits} AS double) END"

    def filled(c: str, text: str) -> str:
        return f"CASE WHEN {is_raw_missing_sql(c)} THEN '{text}' ELSE {c} END AS {c}"

    return runner_orders.selectExpr(
        "order_id",
        "runner_id",
        filled("pickup_time", MIDNIGHT_TEXT),
        filled("cancellation", NOT_APPLICABLE),
        f"{measure('distance')} AS distance_numeric",
        f"{measure('duration')} AS duration_numeric",
    )


def fill_missing_id_lists(customer_orders: DataFrame) -> DataFrame:
    """Missing exclusions and extras (NULL, '' or 'null' exactly) become '0'.

    Each column is judged on its own value; other text is left as it is. Idempotent.
    """
    lists = ("exclusions", "extras")
    return fill_missing(
        customer_orders,
        {c: ZERO_ID_LIST for c in lists},
        {c: F.expr(is_raw_missing_sql(c)) for c in lists},
    )


def migrate_measure_columns(runner_orders: DataFrame) -> DataFrame:
    """Replace text distance and duration with numeric columns.

    The numbers keep the digits and dots of the trimmed text; NULL when nothing
    remains or the remainder is not a number. The text columns are dropped.
    """
    migrated = migrate_column(
        runner_orders, "distance", "distance_numeric", parse_measure_sql("trim(distance)")
    )
    return migrate_column(migrated, "duration", "duration_numeric", parse_measure_sql("trim(duration)"))


def by_order(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by order over all shuffle partitions, for joins on the order.

    Order ids compress so well that by their size in the shuffle Spark would merge very many rows
    into one task, which then has to sort them all. With a fixed number of partitions it doesn't.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order_id")


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines whose order has a delivered dispatch; each line once however many.

    A semi join: the line side is never multiplied by repeated dispatches, so these need not
    be collapsed before.
    """
    return lines.join(by_order(deliveries.where("delivered").select("order_id")), "order_id", "left_semi")
