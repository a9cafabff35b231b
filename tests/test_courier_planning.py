"""Courier planning on a few deliveries, made up for the test, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import courier_planning

COLUMNS = "order_id long, runner_id long, pickup_ts timestamp_ntz, distance_km double, duration_min double, delivered boolean"


def at(text):
    return text and dt.datetime.fromisoformat(f"2022-{text}")


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [
        (1, 5, at("03-03 23:50"), 13.45, 30.0, True),
        (2, 5, at("03-04 00:05"), 2.0, 15.0, True),
        (3, 5, at("03-04 00:20"), None, 10.0, True),
        (4, 6, at("03-04 00:10"), 1.0, 0.5, True),
        (5, None, at("03-04 00:10"), 4.0, 99999999999999.0, True),
        (6, 6, None, 4.0, 20.0, True),
        (7, 6, at("03-04 00:10"), 4.0, 20.0, False),
        (8, 6, at("03-06 12:00"), 4.0, None, True),
        (9, 6, at("03-07 12:00"), 4.0, 1.0, True),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pay(spark, deliveries):
    runners = spark.createDataFrame([(5,), (5,), (7,)], "runner_id long")
    thursday_week, friday = dt.date(2022, 2, 25), dt.date(2022, 3, 4)
    assert rows(courier_planning.pay_statements(deliveries, runners)) == [
        (5, thursday_week, 1, 0, 13.45, Decimal("4.04")),
        (5, friday, 2, 1, 2.0, Decimal("0.60")),
    ]
    left_out = courier_planning.unpayable_deliveries(deliveries, runners).select("order_id", "reason")
    unknown = "courier not registered"
    assert rows(left_out) == [(4, unknown), (5, unknown), (6, "no pickup time"), (8, unknown), (9, unknown)]


def test_deliveries_under_way(deliveries):
    # Order 1 arrives at the moment order 3 is picked up; order 5 never arrives.
    assert rows(courier_planning.peak_deliveries_under_way(deliveries)) == [
        (dt.date(2022, 3, 3), 1, 1, at("03-03 23:50")),
        (dt.date(2022, 3, 4), 4, 4, at("03-04 00:10")),
        (dt.date(2022, 3, 7), 1, 2, at("03-07 12:00")),
    ]


def test_delivery_times_are_learned_from_the_past(spark):
    past = [(i, 1, at("01-01 10:00"), float(i % 4) + 0.5, 10.0 * (i % 4), True) for i in range(100)]
    future = [
        (200, 1, at("02-01 00:00"), 2.2, 500.0, True),
        (201, 1, at("02-02 10:00"), 77.0, 500.0, True),
        (202, None, at("02-02 10:00"), None, None, True),
    ]
    cutoff = at("02-01 00:00")
    table = spark.createDataFrame(past + future, COLUMNS)
    model = courier_planning.learn_delivery_times(table, cutoff)
    found = courier_planning.estimate_delivery_times(table, model, cutoff)
    assert {r.order_id: r.estimated_min for r in found.collect()} == {200: 20.0, 201: 10.0, 202: 10.0}
