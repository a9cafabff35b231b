"""Loyalty operators on a few sales whose answers were worked out by hand.

The sales are made up for the test: ties, repeated purchases, missing dates and products,
products that are not on the menu, and two accounts that differ only by case.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import loyalty

MENU = [(10, "flat white", 4), (11, "bagel", 6), (12, "nigiri set", 9), (13, "water", None)]
SALES = [
    ("kim", "2021-03-02", 11), ("kim", "2021-03-02", 10), ("kim", "2021-03-09", 12),
    ("kim", "2021-03-20", 10), ("kim", "2021-03-20", 10),
    ("lou", "2021-01-15", 10), ("lou", "2021-01-08", 11), ("lou", None, 11), ("lou", "2021-02-02", 77),
    ("Kim", "2021-03-02", 10), ("may", "2021-02-10", None),
]
MEMBERS = [("kim", "2021-03-30"), ("kim", "2021-03-09"), ("lou", "2021-01-05"), ("may", None), ("zoe", "2021-01-06")]


def day(text):
    return text and dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark):
    sales = [(customer, day(date), product) for customer, date, product in SALES]
    members = [(customer, day(date)) for customer, date in MEMBERS]
    return (
        spark.createDataFrame(sales, "customer_id string, order_date date, product_id int"),
        spark.createDataFrame(members, "customer_id string, join_date date"),
        spark.createDataFrame(MENU, "product_id int, product_name string, price int"),
    )


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_spend_and_products(shop):
    sales, _, menu = shop
    assert dict(rows(loyalty.customer_spend(sales, menu))) == {"kim": 27, "lou": 16, "Kim": 4, "may": None}
    first = dict(rows(loyalty.first_purchase(sales, menu), "customer_id", "product_id"))
    assert first == {"kim": 10, "lou": 11, "Kim": 10, "may": None}
    favourites = rows(loyalty.favourite_products(sales, menu), "customer_id", "product_id", "total_count")
    assert favourites == [("Kim", 10, 1), ("kim", 10, 3), ("lou", 11, 2)]
    assert dict(rows(loyalty.visit_days(sales))) == {"kim": 3, "lou": 3, "Kim": 1, "may": 1}


def test_visits_around_joining(shop):
    sales, members, menu = shop
    columns = "customer_id", "product_id"
    after = rows(loyalty.first_purchase_after_join(sales, members, menu), *columns)
    assert after == [("kim", 10), ("kim", 10), ("lou", 11)]
    on_day = rows(loyalty.first_purchase_after_join(sales, members, menu, inclusive=True), *columns)
    assert on_day == [("kim", 12), ("lou", 11)]
    before = rows(loyalty.last_purchase_before_join(sales, members, menu), *columns)
    assert before == [("kim", 10), ("kim", 11)]
    assert rows(loyalty.pre_membership_spend(sales, members, menu)) == [("kim", 2, 10)]


def test_points(shop):
    sales, members, menu = shop
    # The nigiri set earns double: 18 x 10 + 9 x 20.
    assert dict(rows(loyalty.loyalty_points(sales, menu)))["kim"] == 360
    assert dict(rows(loyalty.promo_points(sales, members, menu))) == {"kim": 270, "lou": 320}
    # Until the end of January: a bagel in the first week, a coffee after it.
    assert dict(rows(loyalty.promo_points_first_week(sales, members, menu))) == {"lou": 6 * 20 + 4 * 10}


def test_ledgers(shop):
    sales, members, menu = shop
    ledger = rows(loyalty.membership_ledger(sales, members, menu), "customer_id", "product_id", "member")
    assert len(ledger) == len(SALES)
    assert [x for x in ledger if x[0] == "lou"] == [
        ("lou", 10, "Y"), ("lou", 11, "N"), ("lou", 11, "Y"), ("lou", 77, "Y"),
    ]
    ranks = rows(loyalty.ranked_membership_ledger(sales, members, menu), "customer_id", "ranking")
    assert [r for c, r in ranks if c == "kim"] == [2, 3, 3, None, None]
    own = rows(loyalty.ranked_membership_ledger_members_only(sales, members, menu), "customer_id", "ranking")
    assert [r for c, r in own if c == "kim"] == [1, 2, 2, None, None]


def test_customer_profile(shop):
    sales, members, menu = shop
    profile = {r.customer_id: r for r in loyalty.customer_360(sales, members, menu).collect()}
    lou = profile["lou"]
    assert (lou.items_bought, lou.total_visiting_days, lou.member_amount) == (4, 3, 10)
    assert profile["kim"].join_date == dt.date(2021, 3, 9)
    assert profile["may"].total_amount is None and profile["may"].member_amount == 0


def test_retention(shop):
    retention = rows(loyalty.customer_retention(shop[0]), "cohort_month", "months_later", "active_customers")
    january, february, march = (dt.date(2021, m, 1) for m in (1, 2, 3))
    # lou comes in January and February, may in February, kim and Kim in March.
    assert retention == [
        (january, 0, 1), (january, 1, 1), (january, 2, 0), (february, 0, 1), (february, 1, 0), (march, 0, 2),
    ]


def test_one_account_meets_join_dates_in_many_tasks(spark):
    sales = spark.range(20_000).selectExpr(
        "'guest' AS customer_id", "date_add(DATE'2021-01-01', int(id % 300)) AS order_date", "int(id % 40) AS product_id"
    )
    members = spark.createDataFrame([("guest", dt.date(2021, 2, 1))], "customer_id string, join_date date")
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", False)
        joined = loyalty.with_join_date(sales, members)
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


def test_only_large_accounts_have_copies_of_their_join_date(spark, monkeypatch):
    monkeypatch.setattr(loyalty, "SALES_PER_PART", 10)
    sales = spark.range(40).selectExpr(
        "if(id < 35, 'guest', 'kim') AS customer_id", "DATE'2021-01-01' AS order_date", "int(id) AS product_id"
    )
    members = spark.createDataFrame(
        [(c, dt.date(2021, 2, 1)) for c in ("guest", "kim", "lou")], "customer_id string, join_date date"
    )
    dates = loyalty.join_dates_by_part(members, loyalty.large_accounts(sales))
    assert rows(dates.groupBy("customer_id").count()) == [("guest", 4), ("kim", 1), ("lou", 1)]
    assert loyalty.with_join_date(sales, members).count() == 40


def test_suggestions_leave_baskets_where_they_were_counted(shop, spark, capsys):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        loyalty.product_suggestions(*shop).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin [product" in capsys.readouterr().out
