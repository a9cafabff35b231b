"""Schema-checked reading and table publishing."""

import os

import pytest

from tillroll.plans import tables
from tillroll.sources.readers import SchemaMismatchError, read_source
from tillroll.sources.schemas import SOURCE_SCHEMAS
from tillroll.sources.sinks import publish_table


def test_every_source_reads_with_its_schema(spark, sf0001):
    for name, schema in SOURCE_SCHEMAS.items():
        df = read_source(spark, sf0001, name)
        assert df.schema.simpleString() == schema.simpleString()


def test_schema_mismatch_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "runners.parquet")
    spark.createDataFrame([(1, "2021-01-01")], "runner_id int, registration_date string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_source(spark, scratch_dir, "runners")


def test_load_typed_tables_counts_rows(spark, sf0001):
    got = dict(tuple(r) for r in tables.load_typed_tables(spark, sf0001, namespace="load_test").collect())
    assert set(got) == set(SOURCE_SCHEMAS)
    for name, n in got.items():
        assert n == read_source(spark, sf0001, name).count()


def test_rebuild_is_idempotent(spark, sf0001):
    first = dict(tuple(r) for r in tables.rebuild_delivery_tables(spark, sf0001, namespace="rebuild_test").collect())
    second = dict(tuple(r) for r in tables.rebuild_delivery_tables(spark, sf0001, namespace="rebuild_test").collect())
    assert first == second
    assert set(first) == {"lines", "deliveries", "ratings"}


def test_append_keeps_duplicates(spark, sf0001):
    got = tables.append_late_lines(spark, sf0001, namespace="append_test")
    src = read_source(spark, sf0001, "customer_orders")
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_fill_missing_is_idempotent(spark):
    from tillroll.operators.cleaning import fill_missing_id_lists

    rows = [(1, 1, 1, None, ""), (2, 2, 2, "null", "NaN"), (3, 3, 3, " 7 ", "NULL")]
    df = spark.createDataFrame(
        [r + (None,) for r in rows],
        "order_id long, customer_id long, pizza_id int, exclusions string, extras string, order_time timestamp_ntz",
    )
    once = fill_missing_id_lists(df)
    twice = fill_missing_id_lists(once)
    assert [tuple(r)[3:5] for r in once.orderBy("order_id").collect()] == [("0", "0"), ("0", "NaN"), (" 7 ", "NULL")]
    assert once.collect() == twice.collect()


def test_published_tables_are_registered(spark, sf0001):
    tables.rebuild_delivery_tables(spark, sf0001, namespace="catalog_test")
    names = {t.name for t in spark.catalog.listTables("catalog_test")}
    assert {"lines", "deliveries", "ratings", "ratings_quarantine", "rating_violations"} <= names
    assert spark.table("catalog_test.lines").count() == read_source(spark, sf0001, "customer_orders").count()


def test_update_where_leaves_null_conditions_alone(spark):
    from tillroll.operators.maintenance import fill_missing, migrate_column, update_where

    df = spark.createDataFrame([(1, "a", 5.0), (2, None, None), (None, "c", 7.0)], "k int, s string, x double")
    updated = update_where(df, "k > 1", {"s": "'z'", "x": "x * 2"}).orderBy("x").collect()
    assert [tuple(r) for r in updated] == [(2, "z", None), (1, "a", 5.0), (None, "c", 7.0)]
    filled = fill_missing(df, {"s": "?", "x": 0.0}).orderBy("x").collect()
    assert [tuple(r) for r in filled] == [(2, "?", 0.0), (1, "a", 5.0), (None, "c", 7.0)]
    moved = migrate_column(df, "x", "x_int", "CAST(x AS INT)")
    assert moved.columns == ["k", "s", "x_int"]


def test_every_part_file_is_checked(spark, scratch_dir):
    path = os.path.join(scratch_dir, "runners.parquet")
    good = spark.createDataFrame([(1, None)], "runner_id long, registration_date date")
    good.write.parquet(path)
    assert read_source(spark, scratch_dir, "runners").count() == 1
    good.selectExpr("int(runner_id) AS runner_id", "registration_date").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_source(spark, scratch_dir, "runners")


def test_table_can_be_made_from_itself(spark):
    first = publish_table(spark, spark.range(3), "versions_test", "numbers")
    publish_table(spark, spark.table("versions_test.numbers").selectExpr("id + 10 AS id"), "versions_test", "numbers")
    assert sorted(r.id for r in spark.table("versions_test.numbers").collect()) == [10, 11, 12]
    assert first.count() == 3  # the earlier version is still there for its readers
