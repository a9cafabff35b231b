"""Streaming jobs: stopped and restarted runs end with the batch answer, no row lost or repeated."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from tillroll.operators import  orders
from tillroll.operators.couriers import runner_success_rate
from tillroll.plans import streams
from tillroll.sources.readers import read_source


def split_source(source_dir, table, out_dir, parts):
    """Copy one source table into ``parts`` files, as if it arrived in batches."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    n = data.num_rows
    os.makedirs(out_dir, exist_ok=True)
    files = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        files.append((path, data.slice(lo, hi - lo)))
    return files


def arrive(files, upto):
    for path, table in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(table, path)


@pytest.fixture()
def places(scratch_dir):
    return os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")


def test_hour_counts_match_batch_shape(spark, sf0001):
    assert orders.hourly_volume(read_source(spark, sf0001, "customer_orders")).count() <= 24


def test_jobs_read_tables_of_many_files(spark, sf0001, scratch_dir):
    files = split_source(sf0001, "customer_orders", os.path.join(scratch_dir, "customer_orders.parquet"), 3)
    arrive(files, 2)
    streams.streaming_hourly_volume(spark, scratch_dir)
    arrive(files, 3)
    total = streams.streaming_hourly_volume(spark, scratch_dir)
    lines = read_source(spark, sf0001, "customer_orders").where("order_time IS NOT NULL")
    assert total.agg({"total_pizzas": "sum"}).first()[0] == lines.count()
