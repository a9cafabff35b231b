"""Deleting orders and merging corrections; all rows are made up for the tests."""

import datetime as dt
import os

import pytest

from tillroll.operators import retention
from tillroll.plans import tables
from tillroll.sources.readers import SchemaMismatchError, read_source
from tillroll.sources.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS, RUNNER_RATINGS
from tillroll.sources.sinks import (
    current_version,
    publish_table,
    remove_replaced_versions,
    replaced_versions,
)

CUTOFF = dt.datetime(2021, 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_null_condition_keeps_the_row(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "id int, n int")
    assert rows(retention.delete_where(df, "n > 6")) == [(1, 5), (2, None)]


def test_orders_expire_by_their_latest_line(spark):
    at = dt.datetime
    lines = [
        (1, at(2020, 12, 31, 23, 59, 59)),
        (2, at(2020, 5, 1)),
        (2, at(2021, 1, 1)),  # exactly at the cutoff
        (3, None),
        (4, at(2020, 5, 1)),
        (4, None),
    ]
    df = spark.createDataFrame(lines, "order_id long, order_time timestamp_ntz")
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert rows(retention.expired_orders(df, CUTOFF)) == [(1,), (4,)]
    spark.conf.unset("spark.sql.session.timeZone")


@pytest.fixture()
def shop(spark, scratch_dir):
    old, new = dt.datetime(2020, 3, 1), dt.datetime(2021, 3, 1)
    lines = [(1, 1, 1, None, None, old), (1, 1, 1, None, None, None), (2, 1, 1, None, None, new), (2, 1, 1, None, None, new)]
    sent = [(1, 7, "2020-03-01 10:00:00", "1km", "5", None), (3, 7, "2020-03-01 10:00:00", "1km", "5", None)]
    rated = [(1, 1, 7, 5, "01-03-2020"), (2, None, 7, 5, "01-03-2020"), (3, 2, 7, 5, "01-03-2021")]
    for name, data, schema in (
        ("customer_orders", lines, CUSTOMER_ORDERS),
        ("runner_orders", sent, RUNNER_ORDERS),
        ("runner_ratings", rated, RUNNER_RATINGS),
    ):
        spark.createDataFrame(data, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def test_deleted_orders_are_gone_from_every_version(spark, shop):
    deleted = rows(tables.delete_orders(spark, shop, "purge_test", CUTOFF))
    assert deleted == [("dispatches", 2, 1, 1), ("lines", 4, 2, 2), ("ratings", 3, 1, 2)]
    assert rows(spark.table("purge_test.lines").select("order_id")) == [(2,), (2,)]
    assert rows(spark.table("purge_test.ratings").select("order_id")) == [(2,), (None,)]
    for name in ("lines", "dispatches", "ratings"):
        assert replaced_versions(spark, "purge_test", name) == []
    again = rows(tables.purge_orders(spark, CUTOFF, "purge_test"))
    assert again == [("dispatches", 1, 0, 1), ("lines", 2, 0, 2), ("ratings", 2, 0, 2)]


def test_deletion_that_stopped_half_way_is_completed(spark, shop, monkeypatch):
    def fail_at_ratings(df, keys, key):
        if "rating_id" in df.columns:
            raise OSError("disk full")
        return df.join(keys, key, "left_anti").select(*df.columns)

    monkeypatch.setattr(retention, "delete_keys", fail_at_ratings)
    with pytest.raises(OSError):
        tables.delete_orders(spark, shop, "half_test", CUTOFF)
    monkeypatch.undo()
    assert rows(tables.purge_orders(spark, CUTOFF, "half_test")) == [
        ("dispatches", 1, 0, 1), ("lines", 4, 2, 2), ("ratings", 3, 1, 2)
    ]


def test_current_version_and_those_of_others_stay(spark, monkeypatch):
    for n in range(3):
        publish_table(spark, spark.range(n), "version_test", "numbers")
    current = current_version(spark, "version_test", "numbers")
    monkeypatch.setattr("tillroll.sources.sinks._WRITTEN", set())
    left = remove_replaced_versions(spark, "version_test", "numbers")
    assert len(left) == 2 and len(replaced_versions(spark, "version_test", "numbers")) == 2
    assert current_version(spark, "version_test", "numbers") == current
    assert spark.table("version_test.numbers").count() == 2


def test_corrections_replace_whole_orders(spark):
    table = spark.createDataFrame([(1, 5.0), (1, 6.0), (2, 1.0), (2, 1.0), (None, 3.0)], "order_id long, km double")
    corrections = spark.createDataFrame([(None, 1), (4.0, 3), (4.0, 3)], "km double, order_id long")
    once = retention.replace_keys(table, corrections, "order_id")
    expected = sorted([(1, None), (2, 1.0), (2, 1.0), (3, 4.0), (3, 4.0), (None, 3.0)], key=repr)
    assert rows(once) == expected
    assert rows(retention.replace_keys(once, corrections, "order_id")) == expected


def test_merged_corrections_are_published_and_counted(spark):
    schema = "order_id long, distance_km double"
    publish_table(spark, spark.createDataFrame([(1, None), (2, 2.0)], schema), "merge_test", "sent")
    late = spark.createDataFrame([(1, 3.0), (5, 1.0)], schema)
    for log in ((1, 1), (2, 0)):
        merged = tables.correct_deliveries(spark, late, "merge_test", "sent")
        assert rows(merged) == rows(spark.table("merge_test.sent")) == [(1, 3.0), (2, 2.0), (5, 1.0)]
        assert rows(spark.table("merge_test.sent_log")) == [log]


def test_part_file_without_a_column_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "runners.parquet")
    whole = spark.createDataFrame([(1, dt.date(2021, 1, 1))], "runner_id long, registration_date date")
    whole.write.parquet(path)
    read_source(spark, scratch_dir, "runners", verify_each_file=True)
    whole.select("runner_id").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_source(spark, scratch_dir, "runners", verify_each_file=True)


def test_orders_without_courier_are_listed(spark, scratch_dir):
    lines = [(n, 1, 1, None, None, None) for n in (1, 2, 3)]
    sent = [(1, 7, None, None, None, None), (1, None, None, None, None, None), (2, None, None, None, None, ""),
            (3, None, None, None, None, "Store cancelled"), (4, None, None, None, None, None)]
    spark.createDataFrame(lines, CUSTOMER_ORDERS).write.parquet(os.path.join(scratch_dir, "customer_orders.parquet"))
    spark.createDataFrame(sent, RUNNER_ORDERS).write.parquet(os.path.join(scratch_dir, "runner_orders.parquet"))
    rated = tables.ratings_for_delivered_orders(spark, scratch_dir, "seed_test")
    assert rows(rated.select("order_id", "runner_id")) == [(1, 7)]
    assert rows(spark.table("seed_test.unrated_orders")) == [(2,)]
