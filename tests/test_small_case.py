"""A few pizza orders whose answers were worked out by hand.

Orders and dispatches are made up for the test, with the ways in which they go wrong: missing
values in several spellings, a dispatch sent twice, a pickup before midnight that ends after it,
an unnamed product and a phone number typed as a distance.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, couriers, ingredients, orders, pricing, profiling, reports
from tillroll.sources.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS

LINES = [
    (501, 7, 1, "3", None, "2021-06-04 12:00:00"),
    (501, 7, 2, "1", "2, 2", "2021-06-04 12:00:00"),
    (502, 8, 1, None, "null", "2021-06-05 18:30:00"),
    (503, 7, 2, "1,3", "3", "2021-06-05 23:50:00"),
    (504, 9, 3, "", "", "2021-06-07 09:15:00"),
    (505, None, 1, "NaN", "9", None),
]
DISPATCHES = [
    (501, 21, "2021-06-04 12:10:20", "6km", "15 minutes", ""),
    (501, 21, "2021-06-04 12:10:20", "6km", "15 minutes", ""),
    (502, 21, "2021-06-05 18:50:10", "9.5 km", "20mins", None),
    (503, 22, "2021-06-05 23:58:00", "4", "5", "null"),
    (504, 22, "null", "null", "null", "Rider ill "),
    (505, None, "2021-06-08 10:00:00", "0711234567890", "60", ""),
]


@pytest.fixture(scope="module")
def shop(spark):
    lines = [(*row[:5], row[5] and dt.datetime.fromisoformat(row[5])) for row in LINES]
    raw_lines = spark.createDataFrame(lines, CUSTOMER_ORDERS)
    raw_deliveries = spark.createDataFrame(DISPATCHES, RUNNER_ORDERS)
    return {
        "raw_deliveries": raw_deliveries,
        "raw_lines": raw_lines,
        "lines": cleaning.clean_order_lines(raw_lines),
        "deliveries": cleaning.clean_deliveries(raw_deliveries),
        "names": spark.createDataFrame([(1, "Funghi"), (2, "Marinara")], "pizza_id int, pizza_name string"),
        "prices": spark.createDataFrame([(1, 11)], "pizza_id int, price int"),
        "recipes": spark.createDataFrame([(1, "1, 3"), (2, "2")], "pizza_id int, toppings string"),
        "toppings": spark.createDataFrame(
            [(1, "Basil"), (2, "Capers"), (3, "Olives")], "topping_id int, topping_name string"
        ),
    }


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_orders(shop):
    lines, deliveries, names = shop["lines"], shop["deliveries"], shop["names"]
    assert orders.items_ordered(lines).first()[0] == 6 and orders.unique_orders(lines).first()[0] == 5
    assert rows(orders.deliveries_per_runner(deliveries)) == [(21, 2), (22, 1), (None, 1)]
    delivered = rows(orders.delivered_by_product(lines, deliveries, names), "pizza_name", "delivered_pizzas")
    assert delivered == [("Funghi", 3), ("Marinara", 2)]
    assert rows(orders.largest_delivered_order(lines, deliveries)) == [(501, 2)]
    changes = rows(orders.change_breakdown(lines, deliveries), "customer_id", "change_flag", "total_pizzas")
    assert changes == [(7, "At least 1 Change", 3), (8, "No Change", 1), (None, "At least 1 Change", 1)]
    assert orders.fully_customised_items(lines, deliveries).first()[0] == 2
    mix = rows(orders.customer_product_mix(lines, names), "customer_id", "pizza_name", "total_pizza")
    assert mix == [(7, "Funghi", 1), (7, "Marinara", 2), (8, "Funghi", 1), (None, "Funghi", 1)]
    weekdays = [tuple(r) for r in orders.weekday_volume(lines).collect()][:3]
    assert weekdays == [("Friday", 2), ("Saturday", 2), ("Monday", 1)]


def test_couriers(shop):
    lines, deliveries = shop["lines"], shop["deliveries"]
    # 620 s and 1,210 s are 10.33 and 20.17 minutes.
    waits = rows(couriers.avg_pickup_time(lines, deliveries))
    assert waits == [(21, Decimal("15.25")), (22, Decimal("8.00"))]
    spread = couriers.delivery_time_spread(deliveries).first()
    assert tuple(spread) == ("19:10:10", "00:03:00", "19:07:10")
    success = rows(couriers.runner_success_rate(deliveries))
    assert success == [(21, 2, 2, 100.0), (22, 1, 2, 50.0), (None, 1, 1, 100.0)]
    speeds = {r[0]: tuple(r[1:]) for r in rows(couriers.runner_speed(deliveries))}
    assert speeds[21] == ("8 km", "18 minutes", "0.29 hours", "26 km")
    assert speeds[22] == ("4 km", "5 minutes", "0.08 hours", "48 km")
    sizes = {r[0]: tuple(r[1:3]) for r in rows(couriers.prep_time_by_size(lines, deliveries))}
    assert sizes == {1: (2, Decimal("14.08")), 2: (1, Decimal("10.33"))}
    detail = rows(couriers.prep_time_detail(lines, deliveries), "order_id", "pickup_time")
    assert len(detail) == 6 and (504, "00:00:00") in detail and (502, "2021-06-05 18:50:10") in detail


def test_profiles(shop):
    reasons = rows(profiling.cancellation_breakdown(shop["deliveries"]))
    assert reasons == [("rider ill", 1)]
    assert profiling.pickup_before_order(shop["lines"], shop["deliveries"]).count() == 0
    assert profiling.split_order_times(shop["raw_lines"]).count() == 0


def test_ingredients(shop):
    lines, deliveries, names = shop["lines"], shop["deliveries"], shop["names"]
    recipes, toppings = shop["recipes"], shop["toppings"]
    assert rows(ingredients.recipe_toppings(recipes)) == [(1, 1, 1), (1, 2, 3), (2, 1, 2)]
    assert ingredients.exploded_toppings(lines).count() == 8
    standard = rows(ingredients.standard_ingredients(recipes, toppings, names), "standard_toppings")
    assert standard == [("Basil, Olives",), ("Capers",)]
    assert rows(ingredients.top_extra(lines, toppings)) == [("Capers", 2)]
    assert rows(ingredients.top_exclusion(lines, toppings)) == [("Basil", 2)]
    # The Marinara of order 501 goes without basil, which also counts for its Funghi.
    usage = dict(rows(ingredients.ingredient_usage(lines, deliveries, recipes, toppings)))
    assert usage == {"Basil": 2, "Capers": 4, "Olives": 3}
    per_line = dict(rows(ingredients.ingredient_usage_per_line(lines, deliveries, recipes, toppings)))
    assert per_line == {"Basil": 3, "Capers": 4, "Olives": 3}
    extras = rows(ingredients.ingredient_labels(lines, recipes, toppings, names), "final_order_ingredients")
    assert [x for (x,) in extras if x] == ["Marinara: 2xCapers, 2xCapers, ", "Marinara: Olives, "]
    full = rows(ingredients.ingredient_labels_full(lines, recipes, toppings, names), "ingredients")
    assert sorted(x for (x,) in full) == [
        "Funghi: Basil", "Funghi: Basil, Olives", "Funghi: Basil, Olives", "Marinara: 3xCapers",
        "Marinara: Capers, Olives",
    ]
    named = rows(ingredients.order_item_labels_named(lines, toppings, names), "order_item")
    assert sorted(x for (x,) in named) == [
        "Funghi", "Funghi", "Funghi - Exclude Olives", "Marinara - Exclude Basil - Extra Capers, Capers",
        "Marinara - Exclude Basil, Olives - Extra Olives",
    ]


def test_pricing(shop):
    lines, deliveries, names, prices = (shop[k] for k in ("lines", "deliveries", "names", "prices"))
    assert pricing.delivered_revenue(lines, deliveries, names, prices).first()[0] == "$33"
    priced = pricing.surcharge_pricing(lines, names, shop["toppings"], prices, topping="Olives")
    assert [r[0] for r in rows(priced, "total_price")] == [0, 1, 11, 11, 11]
    fees = pricing.revenue_with_extra_fees(lines, deliveries, names, prices, shop["toppings"]).first()
    assert tuple(fees) == (33, 3, 36)
    # 33.00 of sales; 1.80, 2.85 and 1.20 of pay, and that of the mistyped distance.
    assert pricing.net_profit(lines, deliveries, names, prices).first()[0] == Decimal("-213370370339.85")


def test_couriers_are_paid_for_named_products_only(spark, shop):
    day = dt.datetime(2021, 6, 4, 12)
    lines = cleaning.clean_order_lines(
        spark.createDataFrame([(1, 1, 1, None, None, day), (2, 1, 3, None, None, day)], CUSTOMER_ORDERS)
    )
    sent = [(order, 5, "2021-06-04 12:30:00", "10", "9", None) for order in (1, 2)]
    deliveries = cleaning.clean_deliveries(spark.createDataFrame(sent, RUNNER_ORDERS))
    kpis = pricing.daily_delivery_kpis(lines, deliveries, shop["names"], shop["prices"]).first()
    assert (kpis.orders, kpis.revenue, kpis.courier_pay) == (2, 11, Decimal("3.00"))
    assert pricing.net_profit(lines, deliveries, shop["names"], shop["prices"]).first()[0] == Decimal("8.00")


def test_report(spark, shop):
    ratings = spark.createDataFrame([], "rating_id long, order_id long, runner_id long, rating int, rating_date date")
    report = reports.delivery_report_per_order(shop["lines"], shop["deliveries"], ratings)
    found = {r.order_id: (r.time_to_pickup_mins, r.avg_speed_kmph, r.total_pizzas) for r in report.collect()}
    assert {order: found[order] for order in (501, 502, 503)} == {501: (10, 24, 2), 502: (20, 28, 1), 503: (8, 48, 1)}


def test_repeated_dispatches_count_lines_once(shop):
    lines, recipes, toppings = shop["lines"], shop["recipes"], shop["toppings"]
    repeated = cleaning.clean_dispatches(shop["raw_deliveries"].unionByName(shop["raw_deliveries"]))
    expected = rows(orders.change_breakdown(lines, shop["deliveries"]))
    assert rows(orders.change_breakdown(lines, repeated)) == expected != []
    used = rows(ingredients.ingredient_usage(lines, shop["deliveries"], recipes, toppings))
    assert rows(ingredients.ingredient_usage(lines, repeated, recipes, toppings)) == used != []


def test_lines_meet_dispatches_in_all_partitions(spark, capsys):
    lines = spark.range(1000).selectExpr("id AS order_id", "id AS customer_id")
    deliveries = spark.range(1000).selectExpr("id AS order_id", "true AS delivered", "2.5D AS distance_km")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        parts = cleaning.delivered_lines(lines, deliveries).select(F.spark_partition_id()).distinct().count()
        couriers.avg_distance_per_customer(lines, deliveries).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_one_full_label_for_equal_changes(shop, spark, monkeypatch):
    made, label = [], ingredients._full_labels
    monkeypatch.setattr(ingredients, "_full_labels", lambda rows, toppings: made.append(rows.count()) or label(rows, toppings))
    lines = spark.range(60).selectExpr(
        "id AS order_id", "1 AS pizza_id", "if(id % 2 = 0, array(3, 1, 3), array(1, 3)) AS exclusion_ids",
        "if(id % 3 = 0, array(2, 3), array(3, 2)) AS extra_ids",
    )
    labels = ingredients.ingredient_labels_full(lines, shop["recipes"], shop["toppings"], shop["names"])
    assert rows(labels) == sorted(((i, "Funghi: Capers, Olives") for i in range(60)), key=repr)
    # One for the changed pizza and one for each product without changes.
    assert made == [1, 2]
