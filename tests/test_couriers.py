"""Times of orders and pickups in a session whose clock skips an hour."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import cleaning, couriers, profiling, reports
from tillroll.sources.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS


@pytest.fixture()
def new_york(spark):
    """New York clocks went from 02:00 to 03:00 on 2021-03-14."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_times_do_not_depend_on_the_session_zone(spark, new_york):
    # Made up for the test.
    placed = [(1, 5, 1, None, None, dt.datetime(2021, 3, 14, 1, 50)), (2, 5, 1, None, None, dt.datetime(2021, 3, 14, 3, 5))]
    lines = cleaning.clean_order_lines(spark.createDataFrame(placed, CUSTOMER_ORDERS))
    sent = [(1, 9, "2021-03-14 02:10:00", "5", "10", None), (2, 9, "2021-03-14 02:45:00", "5", "10", None)]
    deliveries = cleaning.clean_deliveries(spark.createDataFrame(sent, RUNNER_ORDERS))
    assert couriers.avg_pickup_time(lines, deliveries).first()[1] == Decimal("0.00")  # 20 and -20 minutes
    detail = {r[0] for r in couriers.prep_time_detail(lines, deliveries).select("pickup_time").collect()}
    assert detail == {"2021-03-14 02:10:00", "2021-03-14 02:45:00"}
    assert {r.prep_seconds for r in couriers.order_prep_times(lines, deliveries).collect()} == {1200, -1200}
    assert profiling.pickup_before_order(lines, deliveries).first().seconds_early == 1200
    ratings = spark.createDataFrame([], "rating_id long, order_id long, runner_id long, rating int, rating_date date")
    report = reports.delivery_report_per_order(lines, deliveries, ratings).collect()
    assert {r.time_to_pickup_mins for r in report} == {20, -20}


def test_verdicts_state_a_conclusion(spark):
    start = dt.datetime(2021, 5, 1, 12)  # made up for the test: larger orders take longer
    placed = [(i, 5, 1, None, None, start) for i in range(1, 7) for _ in range(i)]
    lines = cleaning.clean_order_lines(spark.createDataFrame(placed, CUSTOMER_ORDERS))
    sent = [(i, 9, f"2021-05-{i:02d} 12:{5 + 5 * i}:00", "10", str(10 + i), None) for i in range(1, 7)]
    deliveries = cleaning.clean_deliveries(spark.createDataFrame(sent, RUNNER_ORDERS))
    fit = couriers.prep_time_relationship_verdict(lines, deliveries).first()
    assert fit.n_orders == 6 and fit.verdict
    (trend,) = couriers.speed_trend_verdict(deliveries).collect()
    assert trend.runner_id == 9 and trend.verdict in ("getting slower", "not enough deliveries")
