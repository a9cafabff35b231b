"""Physical plans stay JVM-side, avoid Cartesian products and prune scans."""

import pytest

from tillroll.plans import delivery, loyalty, quality

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate")

JOBS = [
    loyalty.customer_spend, loyalty.first_purchase, loyalty.favourite_products,
    loyalty.first_purchase_after_join, loyalty.ranked_membership_ledger, loyalty.customer_360,
    delivery.delivered_by_product, delivery.change_breakdown, delivery.avg_pickup_time,
    delivery.runner_speed, delivery.runner_scorecard, delivery.ingredient_usage,
    delivery.ingredient_labels_full, delivery.order_item_labels_named, delivery.surcharge_pricing,
    delivery.delivery_report, delivery.net_profit, delivery.daily_delivery_kpis,
    quality.reference_integrity, quality.profile_raw_sources,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(delivery.hourly_volume(spark, sf0001))
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in plan


def test_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(loyalty.promo_points_first_week(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_date), LessThanOrEqual(order_date" in plan


def test_windows_partition_by_a_key(spark, sf0001):
    for job in (loyalty.favourite_products, loyalty.ranked_membership_ledger):
        plan = plan_text(job(spark, sf0001))
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows and all("customer_id" in line for line in windows)
