"""Guests, shifts, claims and demand on a few rows, made up for the tests and worked out by hand."""

import datetime as dt
from itertools import product

from tillroll.operators import courier_planning, demand, guests

DELIVERIES = "order_id long, runner_id long, pickup_ts timestamp_ntz, distance_km double, duration_min double, delivered boolean"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def visits(spark, days):
    day = lambda n: None if n is None else dt.date(2021, 1, 1) + dt.timedelta(days=n)
    return spark.createDataFrame([(who, day(n), 1) for who, n in days], "customer_id string, order_date date, product_id int")


def test_lapsed_customers(spark):
    sales = visits(
        spark,
        [("A", 0), ("a ", 2), ("a", 2), ("a", 4), ("a", 10)]  # gaps 2, 2 and 6; away for 90 days
        + [("b", n) for n in (0, 30, 60, 70)]  # away for exactly 30 days, once the usual gap
        + [("c", n) for n in (84, 88, 92, 94)]  # away for 6 days; median gap 4
        + [("d", 0), ("d", 1), ("d", 2)]  # too few visits
        + [("e", 100), ("e", None)],
    )
    assert rows(guests.lapsed_customers(sales)) == [("a", 4, dt.date(2021, 1, 11), 2.0, 90)]
    assert [r[0] for r in rows(guests.lapsed_customers(sales, factor=1))] == ["a", "c"]


def test_customer_code_matches(spark):
    sales = visits(
        spark,
        [("anna", n) for n in range(40)]
        + [("Ana", 3), ("ana ", 50), ("annna", 1), ("anno", None), ("nana", 2), ("nan", 2), ("", 1), ("ahna", 5)]
        + [("a", n) for n in range(20)]
        + [("aa", 4)],
    )
    members = spark.createDataFrame([("AHNA", None)], "customer_id string, join_date date")
    assert rows(guests.customer_code_matches(sales, members)) == [
        ("", 1, "a", 20, 1),
        ("aa", 1, "a", 20, 1),
        ("ana", 2, "anna", 40, 1),
        ("annna", 1, "anna", 40, 1),
        ("anno", 1, "anna", 40, 0),
    ]


def test_code_matches_are_all_codes_within_one_edit(spark):
    codes = ["".join(c) for n in range(5) for c in product("ab", repeat=n)] + ["é", "éa", "xé"]
    sales = visits(spark, [(c, n) for i, c in enumerate(codes) for n in range(1 + i % 3)])

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    n = {c: 1 + i % 3 for i, c in enumerate(codes)}
    expected = sorted((a, n[a], b, n[b], n[a]) for a in codes for b in codes if n[b] >= 2 * n[a] and near(a, b))
    members = spark.createDataFrame([], "customer_id string, join_date date")
    assert sorted(map(tuple, guests.customer_code_matches(sales, members, factor=2).collect())) == expected


def test_customers_of_any_period(spark):
    sales = visits(spark, [("a", 0), ("a", 0), ("b", 20), ("a", 40), ("c", 100), ("d", None)])
    summaries = guests.daily_summaries(sales)
    between = lambda first, last: tuple(guests.customers_between(summaries, first, last).first())
    assert between(dt.date(2021, 1, 1), dt.date(2021, 1, 1)) == (1.0, 2)
    assert between(dt.date(2021, 1, 2), dt.date(2021, 12, 31)) == (3.0, 3)
    assert between(dt.date(2022, 1, 1), dt.date(2022, 1, 2)) == (0.0, 0)
    # A day whose sales came in two batches has two summaries, which add up.
    late = summaries.unionByName(guests.daily_summaries(visits(spark, [("e", 0), ("a", 0)])))
    assert tuple(guests.customers_between(late, dt.date(2021, 1, 1), dt.date(2021, 1, 1)).first()) == (2.0, 4)
    january, february, april = (dt.date(2021, month, 1) for month in (1, 2, 4))
    assert rows(guests.customers_of_month_ranges(summaries)) == sorted(
        [
            (january, january, 2.0, 3), (january, february, 2.0, 4), (january, april, 3.0, 5),
            (february, february, 1.0, 1), (february, april, 2.0, 2), (april, april, 1.0, 1),
        ],
        key=repr,
    )
    assert guests.customers_of_month_ranges(guests.daily_summaries(sales.limit(0))).count() == 0


def test_estimates_are_close_for_many_customers(spark):
    sales = spark.range(60_000).selectExpr(
        "cast(id % 40000 AS string) AS customer_id", "date_add(DATE '2021-01-01', cast(id % 90 AS int)) AS order_date"
    )
    months = guests.customers_of_month_ranges(guests.daily_summaries(sales))
    exact = sales.where("order_date < DATE '2021-03-01'").select("customer_id").distinct().count()
    found = months.where("from_month = DATE '2021-01-01' AND to_month = DATE '2021-02-01'").first()
    assert abs(found.approx_customers - exact) <= 0.05 * exact


def test_sales_cube(spark):
    day = dt.date(2021, 1, 5)
    ledger = spark.createDataFrame(
        [("a", day, "Soup", 3, "Y"), ("a", day, "Soup", 3, "Y"), ("b", day, None, None, "N"), ("a", None, "Soup", 3, "N")],
        "customer_id string, order_date date, product_name string, price int, member string",
    )
    found = {tuple(r)[:4]: tuple(r)[4:] for r in guests.sales_cube(ledger).collect()}
    january = dt.date(2021, 1, 1)
    assert found["all", None, None, None] == (4, 2, 9)
    assert found["product", None, None, None] == (1, 1, 0)
    assert found["month", None, None, None] == (1, 1, 3)
    assert found["month+product+member", january, "Soup", "Y"] == (2, 1, 6)
    assert found["product+member", None, "Soup", "N"] == (1, 1, 3)
    assert len({key[0] for key in found}) == 8


def test_subtotals_count_customers_where_they_lie(spark, capsys):
    ledger = spark.range(100).selectExpr(
        "string(id) AS customer_id",
        "date_add(DATE'2021-01-05', int(id)) AS order_date",
        "if(id < 50, 'Soup', 'Tea') AS product_name",
        "3 AS price",
        "if(id < 70, 'N', 'Y') AS member",
    )
    guests.sales_cube(ledger).explain()
    moves = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert sum("customer_id" in line and "month" in line for line in moves) == 1


def at(text):
    return text and dt.datetime.fromisoformat(f"2022-{text}")


def test_shifts(spark):
    done = [
        (1, 5, at("03-03 20:00"), 1.0, 10.0, True),
        (2, 5, at("03-03 23:00"), None, 10.0, True),  # exactly 3 hours later
        (3, 5, at("03-04 01:30"), 2.0, None, True),  # the same shift after midnight
        (4, 5, at("03-04 01:30"), 2.0, 5.0, True),
        (5, 5, at("03-04 04:30:01"), 4.0, 5.0, True),
        (6, 6, at("03-04 01:30"), None, None, True),
        (7, 6, at("03-04 02:30"), 9.0, 9.0, False),
        (8, None, at("03-04 02:30"), 9.0, 9.0, True),
        (9, 6, None, 9.0, 9.0, True),
    ]
    shifts = courier_planning.courier_shifts(spark.createDataFrame(done, DELIVERIES))
    assert rows(shifts) == [
        (5, at("03-03 20:00"), at("03-04 01:30"), 4, 5.0, 25.0),
        (5, at("03-04 04:30:01"), at("03-04 04:30:01"), 1, 4.0, 5.0),
        (6, at("03-04 01:30"), at("03-04 01:30"), 1, 0.0, 0.0),
    ]


def test_distance_claims(spark):
    km = {1: 0.1, 2: 0.2, 3: 0.4, 4: 0.6, 5: 0.1, 6: 0.61}  # the middle two are 0.2 and 0.4
    lines = [(order, customer) for order in km for customer in (9, 9, 10)] + [(order, 7000000000) for order in range(11, 17)]
    done = [(order, None, None, distance, 1.0, True) for order, distance in km.items()]
    done += [(order, 1, None, 1.0 if order < 16 else 99.0, 1.0, True) for order in range(11, 17)]
    claims = courier_planning.distance_claims(
        spark.createDataFrame(lines, "order_id long, customer_id long"), spark.createDataFrame(done, DELIVERIES)
    )
    (claim,) = claims.collect()
    # Twice the usual 0.3 km is exactly 0.6 km, which order 4 may claim.
    assert tuple(claim)[:5] == (6, None, 9, 0.61, 0.3) and abs(claim.excess_pay - 0.093) < 1e-12


def test_demand(spark):
    friday = dt.date(2021, 7, 2)
    toppings = spark.createDataFrame([(1, "Basil"), (2, "Capers")], "topping_id int, topping_name string")
    week = lambda n: friday + dt.timedelta(weeks=n)
    use = [("Basil", week(-n), 10) for n in range(1, 53)] + [("Basil", week(1), 99), ("Basil", week(-60), 99)]
    weekly = spark.createDataFrame(use, "topping_name string, week_start date, used long")
    model = demand.learn_demand(weekly, toppings, friday)
    assert rows(model) == [("Basil", 10.0), ("Capers", 0.0)]
    forecast = rows(demand.forecast_demand(model, weekly, friday, weeks=2))
    assert forecast == sorted(
        [("Basil", week(0), 0, 10.0), ("Basil", week(1), 99, 10.0), ("Capers", week(0), 0, 0.0), ("Capers", week(1), 0, 0.0)],
        key=repr,
    )
    # Business has doubled in the latest weeks.
    grown = weekly.selectExpr("topping_name", "week_start", f"used * IF(week_start >= DATE '{week(-12)}', 2, 1) AS used")
    assert round(dict(rows(demand.learn_demand(grown, toppings, friday)))["Basil"]) == 20
