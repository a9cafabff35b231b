"""Every job runs on empty source tables and returns an empty or zero result."""

import inspect
import os

import pytest

from tillroll.plans import delivery, loyalty, quality, streams, tables
from tillroll.sources.schemas import SOURCE_SCHEMAS

JOB_MODULES = (tables, quality, loyalty, delivery, streams)


def all_jobs():
    """Public functions of a session and a source folder, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                    jobs[name] = fn
    return jobs


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


SINGLE_ROW = {
    "load_typed_tables", "rebuild_delivery_tables", "items_ordered", "unique_orders",
    "fully_customised_items", "delivered_revenue", "revenue_with_extra_fees", "net_profit",
    "delivery_time_spread", "delivery_duration_range", "prep_time_size_fit",
    "prep_time_relationship_verdict", "null_counts", "missing_counts", "profile_raw_sources",
    "rating_violations", "reference_integrity", "delete_orders",
}


@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = all_jobs()[name](spark, empty_dir).collect()
    if name not in SINGLE_ROW:
        assert rows == []
    else:
        assert len(rows) >= 1
