"""Streaming jobs over a source folder, with tables and checkpoints placed per source.

The checkpoint lives under the configured ``spark.checkpoint.dir`` (not the
application's own subfolder, so a new application resumes the old progress) and the
table under the table root. The table's name carries a key of the source folder and
the checkpoint's a key of (source, table), so a rerun resumes exactly the progress of
the table it appends to and never mixes sources or tables.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans._inputs import DEFAULT_NAMESPACE, raw
from tillroll.session import configured_checkpoint_dir, table_path
from tillroll.streaming import incremental


def _places(spark: SparkSession, source_dir: str, name: str, namespace: str) -> tuple[str, str]:
    """(table, checkpoint) for a stream; the checkpoint belongs to that table alone."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    target = table_path(spark, namespace, f"{name}_{key}")
    pair = hashlib.sha1(f"{source_dir.rstrip('/')}|{target}".encode()).hexdigest()[:16]
    checkpoint = posixpath.join(configured_checkpoint_dir(spark), "streams", f"{name}_{pair}")
    return target, checkpoint


def _files(source_dir: str, table: str) -> str:
    """All files of a table, which is one Parquet file or a folder of part files.

    A stream can only be given a folder or a pattern; this pattern matches the table alone.
    """
    return posixpath.join(source_dir, f"{table}.parque[t]")


def incremental_clean_lines(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Clean order lines continuously into the clean lines table."""
    target, checkpoint = _places(spark, source_dir, "lines_stream", namespace)
    return incremental.incremental_clean_lines(
        spark, _files(source_dir, "customer_orders"), target, checkpoint
    )


def streaming_customer_spend(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Running spend and items per restaurant customer."""
    target, checkpoint = _places(spark, source_dir, "customer_spend_stream", namespace)
    return incremental.streaming_customer_spend(
        spark, _files(source_dir, "diner_sales"), raw(spark, source_dir, "diner_menu"), target, checkpoint
    )


def streaming_hourly_volume(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Running pizzas per calendar hour."""
    target, checkpoint = _places(spark, source_dir, "hourly_volume_stream", namespace)
    return incremental.streaming_hourly_volume(
        spark, _files(source_dir, "customer_orders"), target, checkpoint
    )


def streaming_runner_metrics(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Running dispatch and delivery counts per courier."""
    target, checkpoint = _places(spark, source_dir, "runner_metrics_stream", namespace)
    return incremental.streaming_runner_metrics(
        spark, _files(source_dir, "runner_orders"), target, checkpoint
    )


def streaming_late_pickups(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Current alerts on orders picked up late or never dispatched."""
    target, checkpoint = _places(spark, source_dir, "late_pickups_stream", namespace)
    return incremental.streaming_late_pickups(
        spark, _files(source_dir, "customer_orders"), _files(source_dir, "runner_orders"), target, checkpoint
    )
