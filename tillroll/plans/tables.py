"""Table maintenance jobs: load, clean, validate, rebuild, append and migrate tables.

Each job writes its tables under ``<table root>/<namespace>.db/`` and returns the
published table read back, so what a caller sees is what was written.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import without_zone
from tillroll.operators import cleaning, maintenance, ratings, retention, row_ids
from tillroll.plans._inputs import DEFAULT_NAMESPACE, raw
from tillroll.session import drop_scratch, save_scratch, table_path
from tillroll.sources.readers import read_source
from tillroll.sources.schemas import SOURCE_SCHEMAS
from tillroll.sources.sinks import (
    append_rows,
    publish_table,
    register_table,
    remove_replaced_versions,
    write_version,
)

# Independent tables a job writes at the same time.
PARALLEL_WRITES = 4
# Lines placed before this time form the existing table in the append job.
LATE_BATCH_START = dt.datetime(2021, 7, 1)
# Orders placed before this time are deleted.
KEEP_FROM = dt.datetime(2021, 1, 1)
# Where the order tables that are subject to deletion live, with their sources. The lines decide which
# orders go, so they are the last to lose them: a deletion that failed half-way can be repeated.
ORDERS_NAMESPACE = "tillroll_orders"
ORDER_TABLES = {"dispatches": "runner_orders", "ratings": "runner_ratings", "lines": "customer_orders"}


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _missing(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """NULLs in each of ``columns``."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first().asDict()


def load_typed_tables(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Read every raw source with its declared schema and publish it as a typed table.

    Fails on any schema difference; values are not changed and identical rows are
    kept. Returns one row per table with the number of rows written.
    """
    def load(table: str) -> tuple[str, int]:
        source = read_source(spark, source_dir, table, verify_each_file=True)
        written = publish_table(spark, source, namespace, table)
        return table.lower(), written.count()

    # The tables are independent; their write jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        counts = list(pool.map(load, SOURCE_SCHEMAS))
    return _counts(spark, counts)


def clean_order_lines(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish the clean lines table and check it kept every input row."""
    source = raw(spark, source_dir, "customer_orders")
    written = publish_table(spark, cleaning.clean_order_lines(source), namespace, "lines")
    n_in, n_out = source.count(), written.count()
    if n_in != n_out:
        raise RuntimeError(f"clean lines has {n_out} rows for {n_in} input rows")
    return written


def clean_deliveries(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish the clean deliveries table."""
    df = cleaning.clean_deliveries(raw(spark, source_dir, "runner_orders"))
    return publish_table(spark, df, namespace, "deliveries")


def clean_deliveries_as_written(
    spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Publish dispatches cleaned with the original sentinel values."""
    df = cleaning.clean_deliveries_as_written(raw(spark, source_dir, "runner_orders"))
    return publish_table(spark, df, namespace, "runner_orders_cleaned")


def publish_ratings(
    spark: SparkSession, runner_ratings: DataFrame, namespace: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Validate ratings; publish accepted rows, the quarantine and violation counts.

    The flagged ratings are written to the checkpoint folder once so the three outputs come from a single
    evaluation. With ``strict`` the job fails when any rating is quarantined.
    Returns (accepted table, violation counts table).
    """
    flagged = save_scratch(ratings.flag_ratings(runner_ratings))
    counts = publish_table(spark, ratings.violation_counts(flagged), namespace, "rating_violations")
    quarantine = publish_table(
        spark, ratings.quarantined_ratings(flagged), namespace, "ratings_quarantine"
    )
    if strict and quarantine.limit(1).count() > 0:
        raise ValueError("ratings break validation rules; see the ratings_quarantine table")
    accepted = publish_table(spark, ratings.accepted_ratings(flagged), namespace, "ratings")
    return accepted, counts


def validated_ratings(
    spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE, strict: bool = False
) -> DataFrame:
    """Publish accepted ratings, quarantining the rest."""
    accepted, _ = publish_ratings(spark, raw(spark, source_dir, "runner_ratings"), namespace, strict)
    return accepted


def rebuild_delivery_tables(
    spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Nightly rebuild: replace the lines, deliveries and ratings tables in ``namespace``.

    A rerun replaces the tables again and never appends copies.
    """
    def write_lines():
        return publish_table(
            spark, cleaning.clean_order_lines(raw(spark, source_dir, "customer_orders")), namespace, "lines"
        )

    def write_deliveries():
        return publish_table(
            spark, cleaning.clean_deliveries(raw(spark, source_dir, "runner_orders")), namespace, "deliveries"
        )

    def write_ratings():
        return publish_ratings(spark, raw(spark, source_dir, "runner_ratings"), namespace)[0]

    # The three tables are independent; their write jobs run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = {
            name: pool.submit(job)
            for name, job in (("lines", write_lines), ("deliveries", write_deliveries), ("ratings", write_ratings))
        }
        return _counts(spark, [(name, f.result().count()) for name, f in futures.items()])


def append_late_lines(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write lines placed before the batch start, then append the later batch by name.

    The batch holds the later and untimed lines with its columns in another order;
    the appended table holds every input line, duplicates kept.
    """
    source = raw(spark, source_dir, "customer_orders")
    columns = source.columns
    early = F.col("order_time") < without_zone(LATE_BATCH_START)
    path = write_version(source.where(early), table_path(spark, namespace, "order_lines"))
    batch = source.where(~F.coalesce(early, F.lit(False))).select(*reversed(columns))
    appended = append_rows(batch, path, columns)
    register_table(spark, namespace, "order_lines", path)
    return appended


def fill_missing_id_lists(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish order lines with missing id lists written as '0'."""
    df = cleaning.fill_missing_id_lists(raw(spark, source_dir, "customer_orders"))
    return publish_table(spark, df, namespace, "customer_orders_filled")


def migrate_measure_columns(
    spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Publish dispatches with numeric distance and duration replacing the text."""
    df = cleaning.migrate_measure_columns(raw(spark, source_dir, "runner_orders"))
    return publish_table(spark, df, namespace, "runner_orders_migrated")


def sorted_order_lines(spark: SparkSession, source_dir: str, order=None) -> DataFrame:
    """All raw order lines sorted; by order id then order time (NULL last) by default."""
    by = order or [F.col("order_id").asc(), F.col("order_time").asc_nulls_last()]
    return raw(spark, source_dir, "customer_orders").orderBy(*by)


def assign_line_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines numbered 1..n."""
    return row_ids.assign_line_ids(raw(spark, source_dir, "customer_orders"))


def ratings_for_delivered_orders(
    spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Publish one stand-in rating per successful order as the ratings table.

    Successful orders without a known courier can't be rated and are published as ``unrated_orders``.
    """
    lines = raw(spark, source_dir, "customer_orders")
    deliveries = cleaning.clean_deliveries(raw(spark, source_dir, "runner_orders"))
    publish_table(spark, ratings.orders_without_courier(lines, deliveries), namespace, "unrated_orders")
    df = ratings.ratings_for_delivered_orders(lines, deliveries)
    return publish_table(spark, df, namespace, "seeded_ratings")


def complete_order_lines(
    spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Fill missing customers and order times of the clean lines from lines of the same order.

    The table is replaced by a new version made from its own rows; if that fails, its name still
    means the old one. ``completed_values`` tells how many values were filled per column.
    """
    columns = ["customer_id", "order_time"]
    lines = publish_table(
        spark, cleaning.clean_order_lines(raw(spark, source_dir, "customer_orders")), namespace, "completed_lines"
    )
    completed = publish_table(
        spark, maintenance.fill_from_group(lines, "order_id", columns), namespace, "completed_lines"
    )
    before, after = (_missing(t, columns) for t in (lines, completed))
    filled = [(c, before[c] - after[c]) for c in columns]
    publish_table(
        spark, spark.createDataFrame(filled, "column_name string, filled bigint"), namespace, "completed_values"
    )
    return completed


def purge_orders(spark: SparkSession, cutoff: dt.datetime, namespace: str = ORDERS_NAMESPACE) -> DataFrame:
    """Delete orders last changed before ``cutoff`` from the published order tables.

    Each table is replaced by a version without these orders, and the replaced versions are removed; a table
    that loses nothing keeps its version. Versions that an earlier application left behind are not
    removed: if they still hold deleted orders, the job fails and names them. Returns the rows
    before, deleted and left per table.
    """
    tables = {name: spark.table(f"`{namespace}`.`{name}`") for name in ORDER_TABLES}
    expired = save_scratch(retention.expired_orders(tables["lines"], cutoff))
    counts, holding = [], []
    for name, table in tables.items():
        before = table.count()
        deleted = table.join(expired, "order_id", "left_semi").count()
        if deleted:
            kept = publish_table(spark, retention.delete_keys(table, expired, "order_id"), namespace, name)
            if kept.count() != before - deleted:
                raise RuntimeError(f"{name} has {kept.count()} rows after deleting {deleted} of {before}")
        for folder in remove_replaced_versions(spark, namespace, name):
            version = spark.read.schema(table.schema).parquet(folder)
            if not version.join(expired, "order_id", "left_semi").isEmpty():
                holding.append(folder)
        counts.append((name, before, deleted, before - deleted))
    drop_scratch(expired)
    if holding:
        raise RuntimeError(f"these table versions of earlier runs hold deleted orders and must be removed: {holding}")
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_deleted long, rows_left long")


def delete_orders(
    spark: SparkSession, source_dir: str, namespace: str = ORDERS_NAMESPACE, cutoff: dt.datetime = KEEP_FROM
) -> DataFrame:
    """Publish order lines, dispatches and ratings as they are, then delete expired orders from all."""
    for name, source in ORDER_TABLES.items():
        publish_table(spark, raw(spark, source_dir, source), namespace, name)
    return purge_orders(spark, cutoff, namespace)


def correct_deliveries(
    spark: SparkSession, corrections: DataFrame, namespace: str = DEFAULT_NAMESPACE, name: str = "corrected_deliveries"
) -> DataFrame:
    """Merge late dispatches into the published table ``name``, replacing what it holds for their orders.

    If the merge fails, the table's name still means the old version. ``<name>_log`` tells how many orders
    were replaced and how many were new.
    """
    table = spark.table(f"`{namespace}`.`{name}`")
    keys = corrections.select("order_id").distinct()
    known = table.select(F.col("order_id").alias("known")).distinct()
    log = keys.join(known, F.col("order_id").eqNullSafe(F.col("known")), "left").agg(
        F.count("known").alias("orders_replaced"), F.count_if(F.col("known").isNull()).alias("orders_added")
    )
    publish_table(spark, log, namespace, f"{name}_log")
    return publish_table(spark, retention.replace_keys(table, corrections, "order_id"), namespace, name)
