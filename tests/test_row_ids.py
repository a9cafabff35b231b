"""Dense line numbering: gap-free, ordered, and independent of partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators.row_ids import assign_line_ids
from tillroll.sources.schemas import CUSTOMER_ORDERS

T = dt.datetime


def lines(spark):
    # Made up for the test.
    rows = [
        (3, 101, 1, "4", "", T(2021, 1, 2, 10, 0)),
        (1, 101, 1, None, None, T(2021, 1, 1, 18, 5)),
        (1, 101, 1, None, None, T(2021, 1, 1, 18, 5)),  # identical line
        (2, None, None, "null", "1, 2", T(2021, 1, 1, 18, 5)),
        (4, 102, 2, "", None, None),
        (5, 103, 2, "NaN", " 7 ", None),
        (1, 101, 2, None, None, T(2021, 1, 1, 18, 5)),
    ]
    return spark.createDataFrame(rows, CUSTOMER_ORDERS)


def test_numbers_are_dense_and_follow_the_order(spark):
    got = assign_line_ids(lines(spark)).orderBy("unique_row_id").collect()
    assert [r.unique_row_id for r in got] == list(range(1, 8))
    assert [(r.order_id, r.pizza_id) for r in got] == [(1, 1), (1, 1), (1, 2), (2, None), (3, 1), (4, 2), (5, 2)]


def test_numbering_ignores_partitioning(spark):
    df = lines(spark)
    base = {tuple(r) for r in assign_line_ids(df).collect()}
    for n in (1, 3, 7):
        shuffled = df.repartition(n, F.rand(seed=n))
        assert {tuple(r) for r in assign_line_ids(shuffled).collect()} == base


def test_many_rows_are_numbered_once(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("order_id"),
        F.lit(1).cast("long").alias("customer_id"),
        (F.col("id") % 3).cast("int").alias("pizza_id"),
        F.lit(None).cast("string").alias("exclusions"),
        F.lit(None).cast("string").alias("extras"),
        F.lit(None).cast("timestamp_ntz").alias("order_time"),
    )
    ids = [r[0] for r in assign_line_ids(df).select("unique_row_id").collect()]
    assert sorted(ids) == list(range(1, 5001))
