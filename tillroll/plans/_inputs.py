"""Shared inputs of the jobs: raw tables and their cleaned forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.sources.readers import read_source

# Namespace the jobs publish their tables in unless told otherwise.
DEFAULT_NAMESPACE = "tillroll"


def raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_source(spark, source_dir, table)


def lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines."""
    return cleaning.clean_order_lines(raw(spark, source_dir, "customer_orders"))


def deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed deliveries, re-sent dispatches collapsed."""
    return cleaning.clean_deliveries(raw(spark, source_dir, "runner_orders"))


def dispatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed deliveries, re-sent dispatches kept: for jobs that only ask which orders were delivered."""
    return cleaning.clean_dispatches(raw(spark, source_dir, "runner_orders"))
