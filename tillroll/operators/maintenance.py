"""Generic table-maintenance operators: conditional updates, column migration, defaults.

Tables are immutable files, so an "update" is a projection that rewrites the chosen
columns and keeps every row; publishing the result replaces the table. Only
``fill_from_group``, which looks at other rows, shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _expr(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def update_where(df: DataFrame, condition: Column | str, assignments: Mapping[str, Column | str]) -> DataFrame:
    """Rows where ``condition`` is true get the new column values; others keep theirs.

    A NULL condition leaves the row alone, as an SQL ``UPDATE ... WHERE`` does. All
    assignments read the row's old values.
    """
    cond = F.coalesce(_expr(condition), F.lit(False))
    return df.withColumns(
        {c: F.when(cond, _expr(v)).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def migrate_column(df: DataFrame, old: str, new: str, expr: Column | str) -> DataFrame:
    """Add ``new`` computed from the row (usually from ``old``), then drop ``old``."""
    return df.withColumn(new, _expr(expr)).drop(old)


def fill_missing(df: DataFrame, defaults: Mapping[str, object], missing: Mapping[str, Column] | None = None) -> DataFrame:
    """Replace missing values with a default per column.

    A value is missing when NULL, or when ``missing[column]`` (a boolean expression)
    is true for the row. Columns not named in ``defaults`` are unchanged.
    """
    missing = missing or {}
    def is_missing(c: str) -> Column:
        return F.col(c).isNull() | F.coalesce(missing[c], F.lit(False)) if c in missing else F.col(c).isNull()

    return df.withColumns(
        {c: F.when(is_missing(c), F.lit(v)).otherwise(F.col(c)) for c, v in defaults.items()}
    )


def scan_table(df: DataFrame, order_by: list[Column] | None = None) -> DataFrame:
    """Every row of a table, optionally sorted (a global sort, range-partitioned)."""
    return df.orderBy(*order_by) if order_by else df


def fill_from_group(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Missing values of ``columns`` replaced by the smallest value that rows with the same key have.

    Present values never change, and rows whose whole group lacks a value keep the gap.
    """
    found = df.groupBy(F.col(key).alias("_key")).agg(*[F.min(c).alias(f"_{c}") for c in columns])
    filled = {c: F.coalesce(c, f"_{c}") for c in columns}
    return df.join(found, F.col(key) == F.col("_key"), "left").withColumns(filled).select(*df.columns)
