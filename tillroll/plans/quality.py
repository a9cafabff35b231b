"""Data-quality jobs over the raw delivery tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, profiling, ratings
from tillroll.plans._inputs import deliveries, raw

DIRTY_TABLES = ("customer_orders", "runner_orders")
PROFILED_TABLES = ("customer_orders", "runner_orders", "runner_ratings")


def _tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: raw(spark, source_dir, n) for n in names}


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """True NULLs per column of the two dirty tables."""
    return profiling.null_counts(_tables(spark, source_dir, DIRTY_TABLES))


def missing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs and placeholder text per column of the two dirty tables."""
    return profiling.missing_counts(_tables(spark, source_dir, DIRTY_TABLES))


def missing_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL / Empty / Valid classes of the raw id lists."""
    return profiling.missing_breakdown(raw(spark, source_dir, "customer_orders"))


def profile_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-pass quality profile of the raw delivery tables."""
    return profiling.profile_raw_sources(_tables(spark, source_dir, PROFILED_TABLES))


def measure_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure spellings that do not parse cleanly."""
    return profiling.measure_parse_failures(raw(spark, source_dir, "runner_orders"))


def rating_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submitted ratings breaking each validation rule."""
    return ratings.rating_violations(raw(spark, source_dir, "runner_ratings"))


def reference_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the delivery tables whose references point nowhere."""
    return profiling.reference_integrity(
        raw(spark, source_dir, "customer_orders"),
        raw(spark, source_dir, "runner_orders"),
        raw(spark, source_dir, "runner_ratings"),
        raw(spark, source_dir, "pizza_names"),
        raw(spark, source_dir, "pizza_toppings"),
    )


def pickup_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders picked up before they were placed."""
    return profiling.pickup_before_order(raw(spark, source_dir, "customer_orders"), deliveries(spark, source_dir))


def split_order_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines carry different order times."""
    return profiling.split_order_times(raw(spark, source_dir, "customer_orders"))


def cancellation_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled dispatches per normalised reason."""
    return profiling.cancellation_breakdown(
        cleaning.clean_deliveries(raw(spark, source_dir, "runner_orders"))
    )
