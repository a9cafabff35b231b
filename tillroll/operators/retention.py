"""Deleting rows for good, and replacing what a table holds for some keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import without_zone


def delete_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows for which ``condition`` isn't true; a NULL condition keeps the row."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among ``keys``; rows without a key stay."""
    return df.join(keys.select(key), key, "left_anti").select(*df.columns)


def expired_orders(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Orders whose latest line is from before ``cutoff``; without any order time, none is."""
    latest = lines.groupBy("order_id").agg(F.max("order_time").alias("latest"))
    return latest.where(F.col("latest") < without_zone(cutoff)).select("order_id")


def replace_keys(df: DataFrame, corrections: DataFrame, key: str) -> DataFrame:
    """``df`` in which the rows of each key in ``corrections`` are exactly those given there.

    Rows of other keys are unchanged, and equal rows are never merged. Corrections without a key
    replace the rows without one. Applying the same corrections again changes nothing.
    """
    keys = corrections.select(F.col(key).alias("_key")).distinct()
    others = df.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    return others.unionByName(corrections.select(*df.columns))
