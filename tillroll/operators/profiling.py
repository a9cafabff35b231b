"""Data-quality profiles and integrity checks of the raw delivery tables.

Every profile is one aggregation pass per table: all per-column counts are computed
together and only partial counts cross the shuffle, then the single result row is
unpivoted to one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numeric import seconds_between
from tillroll.functions.text import (
    is_missing,
    is_raw_missing,
    measure_parses,
    parse_id_list,
)
from tillroll.operators.ingredients import with_names


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def _unpivot_counts(
    df: DataFrame, table: str, counts: dict[str, Column], value_name: str
) -> DataFrame:
    """One aggregation row of ``counts`` turned into (table_name, column_name, value)."""
    row = df.agg(*[expr.cast("long").alias(c) for c, expr in counts.items()])
    return row.unpivot([], list(counts), "column_name", value_name).select(
        F.lit(table).alias("table_name"), "column_name", value_name
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """True NULLs per column of each table; placeholder text is not NULL."""
    parts = [
        _unpivot_counts(df, name, {c: F.count_if(F.col(c).isNull()) for c in df.columns}, "null_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def missing_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs plus, in text columns, exactly '' or 'null' (case-sensitive, untrimmed)."""
    def missing(df: DataFrame, c: str) -> Column:
        return is_raw_missing(c) if _is_text(df, c) else F.col(c).isNull()

    parts = [
        _unpivot_counts(df, name, {c: F.count_if(missing(df, c)) for c in df.columns}, "missing_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Value classes of a raw id-list column.
NULL_CLASS, EMPTY_CLASS, VALID_CLASS = "NULL", "Empty", "Valid"


def missing_breakdown(customer_orders: DataFrame, columns=("exclusions", "extras")) -> DataFrame:
    """Counts of 'NULL' (NULL or 'null'), 'Empty' ('') and 'Valid' values per column."""
    aggs = []
    for c in columns:
        col = F.col(c)
        is_null = col.isNull() | (col == "null")
        is_empty = col == ""
        aggs += [
            F.count_if(is_null).alias(f"{c}\u0001{NULL_CLASS}"),
            F.count_if(~is_null & is_empty).alias(f"{c}\u0001{EMPTY_CLASS}"),
            F.count_if(~is_null & ~is_empty).alias(f"{c}\u0001{VALID_CLASS}"),
        ]
    row = customer_orders.agg(*aggs)
    long = row.unpivot([], row.columns, "key", "count")
    parts = F.split("key", "\u0001")
    return long.where(F.col("count") > 0).select(
        parts[0].alias("column_name"), parts[1].alias("value_class"), F.col("count").cast("long")
    )


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs, blanks, 'null'/'nan' text, present and distinct present values per column.

    All plain counts come from one aggregation. Distinct values are counted column by column,
    each from a scan of that column alone: counted together, they would multiply every row.
    """
    aggs, stack, distinct = ["count(1) AS rows"], [], []
    for i, c in enumerate(df.columns):
        q = f"`{c}`"
        if _is_text(df, c):
            blank = f"({q} IS NOT NULL AND trim({q}) = '')"
            null_text = f"({q} IS NOT NULL AND lower(trim({q})) IN ('null', 'nan'))"
            present = f"({q} IS NOT NULL AND NOT {blank} AND NOT {null_text})"
        else:
            blank = null_text = "false"
            present = f"({q} IS NOT NULL)"
        aggs += [
            f"count_if({q} IS NULL) AS n{i}",
            f"count_if({blank}) AS b{i}",
            f"count_if({null_text}) AS t{i}",
        ]
        stack.append(f"named_struct('column_name', '{c}', 'nulls', n{i}, 'blank', b{i}, 'null_text', t{i})")
        values = df.agg(F.expr(f"count(DISTINCT CASE WHEN {present} THEN {q} END)").alias("distinct_present"))
        distinct.append(values.select(F.lit(c).alias("column_name"), "distinct_present"))
    row = df.agg(*[F.expr(a) for a in aggs])
    counts = row.selectExpr("rows", f"explode(array({', '.join(stack)})) AS p").select("rows", "p.*")
    return counts.join(reduce(DataFrame.unionByName, distinct), "column_name").selectExpr(
        f"'{table}' AS table_name",
        "column_name",
        "CAST(rows AS BIGINT) AS rows",
        "CAST(nulls AS BIGINT) AS nulls",
        "CAST(blank AS BIGINT) AS blank",
        "CAST(null_text AS BIGINT) AS null_text",
        "CAST(rows - nulls - blank - null_text AS BIGINT) AS present",
        "CAST(distinct_present AS BIGINT) AS distinct_present",
    )


def profile_raw_sources(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(df, n) for n, df in tables.items()])


def measure_parse_failures(runner_orders: DataFrame, columns=("distance", "duration")) -> DataFrame:
    """Present measure text that does not parse cleanly, counted per raw spelling.

    Fails when its digits and dots read as no number, or it carries a minus sign.
    """
    parts = [
        runner_orders.where(~is_missing(c) & ~measure_parses(c)).select(
            F.lit(c).alias("column_name"), F.col(c).alias("raw_value")
        )
        for c in columns
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _check(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def reference_integrity(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    runner_ratings: DataFrame,
    pizza_names: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """Rows (or distinct orders) of the delivery tables whose references point nowhere."""
    ids = customer_orders.select(F.concat(parse_id_list("exclusions"), parse_id_list("extras")).alias("_ids"))
    unknown_topping = with_names(ids, pizza_toppings, "_ids").where(
        F.exists("_ids", lambda x: ~F.map_contains_key("_names", x))
    )
    line_orders = customer_orders.select("order_id").distinct()
    dispatch_orders = runner_orders.select("order_id").distinct()
    checks = [
        _check(
            "line_unknown_pizza",
            customer_orders.where(F.col("pizza_id").isNotNull()).join(
                pizza_names.select("pizza_id"), "pizza_id", "left_anti"
            ),
        ),
        _check("line_unknown_topping", unknown_topping),
        _check("order_without_dispatch", line_orders.join(dispatch_orders, "order_id", "left_anti")),
        _check("dispatch_without_lines", dispatch_orders.join(line_orders, "order_id", "left_anti")),
        _check(
            "rating_unknown_order",
            runner_ratings.where(F.col("order_id").isNotNull()).join(
                dispatch_orders, "order_id", "left_anti"
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def earliest_order_times(lines: DataFrame) -> DataFrame:
    """Per order: the earliest non-NULL order time of its lines (partial aggregation)."""
    return lines.groupBy("order_id").agg(F.min("order_time").alias("earliest_order_time"))


def pickup_before_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered dispatches picked up before their order was placed."""
    picked = deliveries.where(F.col("delivered") & F.col("pickup_ts").isNotNull())
    return (
        picked.join(earliest_order_times(lines), "order_id")
        .where(F.col("pickup_ts") < F.col("earliest_order_time"))
        .select(
            "order_id",
            "runner_id",
            "earliest_order_time",
            "pickup_ts",
            seconds_between("pickup_ts", "earliest_order_time").alias("seconds_early"),
        )
    )


def split_order_times(customer_orders: DataFrame) -> DataFrame:
    """Orders whose lines carry two or more distinct order times."""
    return (
        customer_orders.groupBy("order_id")
        .agg(
            F.count_distinct("order_time").alias("distinct_times"),
            F.min("order_time").alias("earliest_order_time"),
            F.max("order_time").alias("latest_order_time"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("distinct_times") >= 2)
    )


def cancellation_breakdown(deliveries: DataFrame) -> DataFrame:
    """Cancelled dispatches per reason, case and surrounding spaces merged."""
    return (
        deliveries.where(~F.col("delivered"))
        .groupBy(F.lower(F.trim("cancellation_reason")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("dispatches"))
    )
