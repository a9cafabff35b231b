"""Approximate jobs stay inside their error bounds against brute-force exact answers."""

import math
from collections import Counter, defaultdict

from tillroll.operators import cleaning, couriers, ingredients, loyalty
from tillroll.sources.readers import read_source


def test_daily_customers_within_five_percent(spark, sf001):
    sales = read_source(spark, sf001, "diner_sales")
    got = {r.order_date: (r.approx_customers, r.sales_rows) for r in loyalty.approx_daily_customers(sales).collect()}
    exact_customers, exact_rows = defaultdict(set), Counter()
    for r in sales.collect():
        if r.order_date is not None:
            exact_customers[r.order_date].add(r.customer_id)
            exact_rows[r.order_date] += 1
    assert set(got) == set(exact_rows)
    for day, (approx, rows) in got.items():
        assert rows == exact_rows[day]
        assert abs(approx - len(exact_customers[day])) <= 0.05 * len(exact_customers[day])


def exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values):
        if (i + 1) / n >= q:
            return v
    return values[-1]


def test_duration_quantiles_within_five_percent(spark, sf001):
    deliveries = cleaning.clean_deliveries(read_source(spark, sf001, "runner_orders"))
    got = {r.runner_id: r for r in couriers.approx_duration_quantiles(deliveries).collect()}
    by_runner = defaultdict(list)
    for r in deliveries.where("delivered AND duration_min IS NOT NULL").collect():
        by_runner[r.runner_id].append(r.duration_min)
    assert set(got) == set(by_runner)
    for runner, values in by_runner.items():
        row = got[runner]
        assert row.deliveries == len(values)
        for q, approx in ((0.5, row.approx_median_min), (0.9, row.approx_p90_min)):
            exact = exact_quantile(values, q)
            assert math.isclose(approx, exact, rel_tol=0.05, abs_tol=1e-9)


def test_top_extras_within_one_percent(spark, sf001):
    lines = cleaning.clean_order_lines(read_source(spark, sf001, "customer_orders"))
    toppings = read_source(spark, sf001, "pizza_toppings")
    names = {r.topping_id: r.topping_name for r in toppings.collect()}
    exact = Counter()
    for r in lines.select("extra_ids").collect():
        for t in r.extra_ids:
            if t in names:
                exact[names[t]] += 1
    got = ingredients.approx_top_extras(lines, toppings).collect()
    assert len(got) == 5
    fifth = sorted(exact.values(), reverse=True)[4]
    top5 = {n for n, _ in exact.most_common(5)}
    for r in got:
        assert abs(r.approx_count - exact[r.topping_name]) <= 0.01 * exact[r.topping_name]
        assert r.topping_name in top5 or abs(exact[r.topping_name] - fifth) <= 0.01 * fifth
