"""Pizza delivery analytics jobs: orders, couriers, ingredients and pricing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    cleaning,
    courier_planning,
    couriers,
    demand,
    ingredients,
    orders,
    pricing,
    ratings,
    reports,
    row_ids,
)
from tillroll.plans._inputs import DEFAULT_NAMESPACE, deliveries, dispatches, lines, raw
from tillroll.session import save_scratch
from tillroll.sources.sinks import publish_table

# Delivery times are learned from pickups before this moment and estimated from then on.
LEARN_UNTIL = dt.datetime(2021, 7, 1)
# Topping demand is forecast from this Friday on, from the orders before.
FORECAST_FROM = dt.date(2021, 7, 2)


def items_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas ordered, cancelled orders included."""
    return orders.items_ordered(raw(spark, source_dir, "customer_orders"))


def unique_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders placed."""
    return orders.unique_orders(raw(spark, source_dir, "customer_orders"))


def deliveries_per_runner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful deliveries per courier."""
    return orders.deliveries_per_runner(deliveries(spark, source_dir))


def delivered_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered pizzas per product."""
    return orders.delivered_by_product(
        lines(spark, source_dir), dispatches(spark, source_dir), raw(spark, source_dir, "pizza_names")
    )


def customer_product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas per customer and product name."""
    return orders.customer_product_mix(raw(spark, source_dir, "customer_orders"), raw(spark, source_dir, "pizza_names"))


def largest_delivered_order(spark: SparkSession, source_dir: str, k: int = 1) -> DataFrame:
    """Delivered orders with the most pizzas (top k)."""
    return orders.largest_delivered_order(lines(spark, source_dir), dispatches(spark, source_dir), k)


def change_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered pizzas with and without changes per customer."""
    return orders.change_breakdown(lines(spark, source_dir), dispatches(spark, source_dir))


def fully_customised_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra."""
    return orders.fully_customised_items(lines(spark, source_dir), dispatches(spark, source_dir))


def hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas ordered per hour of day."""
    return orders.hourly_volume(raw(spark, source_dir, "customer_orders"))


def weekday_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas ordered per weekday."""
    return orders.weekday_volume(raw(spark, source_dir, "customer_orders"))


def weekly_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier sign-ups per Friday-start week."""
    return couriers.weekly_signups(raw(spark, source_dir, "runners"))


def avg_pickup_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean minutes from order to pickup per courier."""
    return couriers.avg_pickup_time(raw(spark, source_dir, "customer_orders"), deliveries(spark, source_dir))


def prep_time_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with their dispatches' pickup times."""
    return couriers.prep_time_detail(raw(spark, source_dir, "customer_orders"), deliveries(spark, source_dir))


def prep_time_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and mean preparation minutes per order size."""
    return couriers.prep_time_by_size(raw(spark, source_dir, "customer_orders"), deliveries(spark, source_dir))


def prep_time_size_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of preparation minutes on order size."""
    return couriers.prep_time_size_fit(raw(spark, source_dir, "customer_orders"), deliveries(spark, source_dir))


def prep_time_relationship_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether larger orders take longer to prepare."""
    return couriers.prep_time_relationship_verdict(
        raw(spark, source_dir, "customer_orders"), deliveries(spark, source_dir)
    )


def avg_distance_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean distance per customer over lines, cancellations as 0, as text."""
    return couriers.avg_distance_per_customer(raw(spark, source_dir, "customer_orders"), deliveries(spark, source_dir))


def avg_distance_per_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean distance of each customer's delivered orders."""
    return couriers.avg_distance_per_delivery(raw(spark, source_dir, "customer_orders"), deliveries(spark, source_dir))


def delivery_time_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest and earliest delivery clock times and the gap."""
    return couriers.delivery_time_spread(deliveries(spark, source_dir))


def delivery_duration_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest minus shortest delivered duration."""
    return couriers.delivery_duration_range(deliveries(spark, source_dir))


def runner_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per courier mean distance, duration and speed as text."""
    return couriers.runner_speed(deliveries(spark, source_dir))


def delivery_speeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Speed of every delivered order."""
    return couriers.delivery_speeds(deliveries(spark, source_dir))


def speed_trend_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend of each courier's speed over time."""
    return couriers.speed_trend_verdict(deliveries(spark, source_dir))


def runner_success_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each courier's dispatches delivered."""
    return couriers.runner_success_rate(deliveries(spark, source_dir))


def runner_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review row per registered courier."""
    return couriers.runner_scorecard(
        raw(spark, source_dir, "runners"),
        raw(spark, source_dir, "customer_orders"),
        deliveries(spark, source_dir),
        ratings.validated_ratings(raw(spark, source_dir, "runner_ratings")),
    )


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and p90 duration per courier."""
    return couriers.approx_duration_quantiles(deliveries(spark, source_dir))


def runner_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and counts per courier from validated ratings."""
    return ratings.runner_rating_summary(ratings.validated_ratings(raw(spark, source_dir, "runner_ratings")))


def standard_ingredients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's recipe as topping names."""
    return ingredients.standard_ingredients(
        raw(spark, source_dir, "pizza_recipes"),
        raw(spark, source_dir, "pizza_toppings"),
        raw(spark, source_dir, "pizza_names"),
    )


def recipe_toppings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recipes as one row per listed topping id."""
    return ingredients.recipe_toppings(raw(spark, source_dir, "pizza_recipes"))


def exploded_toppings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines' exclusion and extra ids, one row per occurrence."""
    return ingredients.exploded_toppings(lines(spark, source_dir))


def top_extra(spark: SparkSession, source_dir: str, k: int = 1) -> DataFrame:
    """Most added extra toppings (top k)."""
    return ingredients.top_extra(lines(spark, source_dir), raw(spark, source_dir, "pizza_toppings"), k)


def top_exclusion(spark: SparkSession, source_dir: str, k: int = 1) -> DataFrame:
    """Most removed toppings (top k)."""
    return ingredients.top_exclusion(lines(spark, source_dir), raw(spark, source_dir, "pizza_toppings"), k)


def approx_top_extras(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The five most added extras in one bounded-memory pass."""
    return ingredients.approx_top_extras(lines(spark, source_dir), raw(spark, source_dir, "pizza_toppings"), k)


def order_item_labels_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line labels starting with the product name."""
    return ingredients.order_item_labels_named(
        lines(spark, source_dir), raw(spark, source_dir, "pizza_toppings"), raw(spark, source_dir, "pizza_names")
    )


def ingredient_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line, sorted extras marked 2x when in the recipe."""
    return ingredients.ingredient_labels(
        lines(spark, source_dir),
        raw(spark, source_dir, "pizza_recipes"),
        raw(spark, source_dir, "pizza_toppings"),
        raw(spark, source_dir, "pizza_names"),
    )


def ingredient_labels_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line, the full ingredient list with counts."""
    return ingredients.ingredient_labels_full(
        lines(spark, source_dir),
        raw(spark, source_dir, "pizza_recipes"),
        raw(spark, source_dir, "pizza_toppings"),
        raw(spark, source_dir, "pizza_names"),
    )


def ingredient_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingredient uses in delivered pizzas, exclusions per order."""
    return ingredients.ingredient_usage(
        lines(spark, source_dir),
        dispatches(spark, source_dir),
        raw(spark, source_dir, "pizza_recipes"),
        raw(spark, source_dir, "pizza_toppings"),
    )


def ingredient_usage_per_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingredient uses in delivered pizzas, exclusions per line."""
    return ingredients.ingredient_usage_per_line(
        lines(spark, source_dir),
        dispatches(spark, source_dir),
        raw(spark, source_dir, "pizza_recipes"),
        raw(spark, source_dir, "pizza_toppings"),
    )


def delivered_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue at base prices."""
    return pricing.delivered_revenue(
        raw(spark, source_dir, "customer_orders"),
        dispatches(spark, source_dir),
        raw(spark, source_dir, "pizza_names"),
        raw(spark, source_dir, "pizza_prices"),
    )


def surcharge_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line price with a surcharge for one extra topping."""
    return pricing.surcharge_pricing(
        lines(spark, source_dir),
        raw(spark, source_dir, "pizza_names"),
        raw(spark, source_dir, "pizza_toppings"),
        raw(spark, source_dir, "pizza_prices"),
    )


def revenue_with_extra_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue with a fee per extra topping."""
    return pricing.revenue_with_extra_fees(
        lines(spark, source_dir),
        dispatches(spark, source_dir),
        raw(spark, source_dir, "pizza_names"),
        raw(spark, source_dir, "pizza_prices"),
        raw(spark, source_dir, "pizza_toppings"),
    )


def net_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales minus courier pay."""
    return pricing.net_profit(
        raw(spark, source_dir, "customer_orders"),
        deliveries(spark, source_dir),
        raw(spark, source_dir, "pizza_names"),
        raw(spark, source_dir, "pizza_prices"),
    )


def daily_delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily operations dashboard."""
    return pricing.daily_delivery_kpis(
        lines(spark, source_dir),
        deliveries(spark, source_dir),
        raw(spark, source_dir, "pizza_names"),
        raw(spark, source_dir, "pizza_prices"),
    )


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fact row per order."""
    return pricing.order_facts(
        lines(spark, source_dir),
        deliveries(spark, source_dir),
        raw(spark, source_dir, "pizza_names"),
        raw(spark, source_dir, "pizza_prices"),
    )


def delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined delivery report, grouped as first written."""
    return reports.delivery_report(
        raw(spark, source_dir, "customer_orders"),
        deliveries(spark, source_dir),
        ratings.validated_ratings(raw(spark, source_dir, "runner_ratings")),
    )


def delivery_report_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report row per delivered dispatch and rating."""
    return reports.delivery_report_per_order(
        raw(spark, source_dir, "customer_orders"),
        deliveries(spark, source_dir),
        ratings.validated_ratings(raw(spark, source_dir, "runner_ratings")),
    )


def order_item_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change label for every numbered order line."""
    numbered = cleaning.clean_order_lines(
        row_ids.assign_line_ids(raw(spark, source_dir, "customer_orders")), keep=("unique_row_id",)
    )
    return ingredients.order_item_labels(
        numbered,
        raw(spark, source_dir, "pizza_toppings"),
        raw(spark, source_dir, "pizza_names"),
    )


def weekday_hour_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas ordered per weekday and hour."""
    return orders.weekday_hour_volume(raw(spark, source_dir, "customer_orders"))


def runner_weekly_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries per courier and pickup week."""
    return couriers.runner_weekly_deliveries(deliveries(spark, source_dir))


def customer_delivered_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered pizzas and base revenue per customer."""
    return pricing.customer_delivered_revenue(
        raw(spark, source_dir, "customer_orders"),
        dispatches(spark, source_dir),
        raw(spark, source_dir, "pizza_names"),
        raw(spark, source_dir, "pizza_prices"),
    )


def courier_payroll(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish weekly pay statements, and the deliveries that cannot be paid with their reasons."""
    done, runners = deliveries(spark, source_dir), raw(spark, source_dir, "runners")
    publish_table(spark, courier_planning.unpayable_deliveries(done, runners), namespace, "unpayable_deliveries")
    return publish_table(spark, courier_planning.pay_statements(done, runners), namespace, "pay_statements")


def peak_deliveries_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most deliveries under way at the same time on each day."""
    return courier_planning.peak_deliveries_under_way(deliveries(spark, source_dir))


def delivery_time_estimates(
    spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE, cutoff: dt.datetime = LEARN_UNTIL
) -> DataFrame:
    """Expected minutes of later deliveries, learned from earlier ones.

    Publishes the model as ``delivery_time_model`` and, as ``delivery_time_error``, the median
    error in minutes on the later deliveries whose duration is known.
    """
    done = deliveries(spark, source_dir)
    learned = courier_planning.learn_delivery_times(done, cutoff)
    model = publish_table(spark, learned, namespace, "delivery_time_model")
    estimates = courier_planning.estimate_delivery_times(done, model, cutoff)
    error = F.percentile_approx(F.abs(F.col("estimated_min") - F.col("duration_min")), 0.5, 10_000)
    publish_table(spark, estimates.agg(error.alias("median_error_min")), namespace, "delivery_time_error")
    return estimates


def courier_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When and how long couriers work, from their pickups."""
    return courier_planning.courier_shifts(deliveries(spark, source_dir))


def distance_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries claimed at far more than the usual distance to the same customer."""
    return courier_planning.distance_claims(raw(spark, source_dir, "customer_orders"), deliveries(spark, source_dir))


def ingredient_demand_forecast(
    spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE, cutoff: dt.date = FORECAST_FROM
) -> DataFrame:
    """Portions of each topping expected per week from ``cutoff`` on, beside those used.

    Publishes the model as ``topping_demand_model`` and the mean weekly error per topping as
    ``topping_demand_error``.
    """
    toppings = raw(spark, source_dir, "pizza_toppings")
    weekly = save_scratch(
        demand.weekly_topping_use(
            lines(spark, source_dir), dispatches(spark, source_dir), raw(spark, source_dir, "pizza_recipes"), toppings
        )
    )
    model = publish_table(spark, demand.learn_demand(weekly, toppings, cutoff), namespace, "topping_demand_model")
    forecast = demand.forecast_demand(model, weekly, cutoff)
    error = F.avg(F.abs(F.col("estimated") - F.col("used"))).alias("mean_weekly_error")
    publish_table(spark, forecast.groupBy("topping_name").agg(error), namespace, "topping_demand_error")
    return forecast
