"""Exact rounding of ratios of integers.

Means and conversions in the reports are rounded to cents, hundredths or whole
numbers. Floating-point division followed by rounding can land on the wrong side of
a half, and the answer can depend on the order in which partial sums were added.
These helpers round the exact ratio ``num / den`` of two integer expressions
instead. Inputs are SQL expressions; results are Columns (the ``*_sql`` forms return
the expression text for composing).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between_sql(start: str, end: str) -> str:
    """Whole seconds from ``start`` to ``end``, timestamps without time zone.

    Unlike ``timestampdiff``, this never goes through the session's time zone, where an hour
    may be missing or repeated.
    """
    return f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS BIGINT)"


def seconds_between(start: str, end: str) -> Column:
    return F.expr(seconds_between_sql(start, end))


def _sign(num: str) -> str:
    return f"(CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END)"


def ratio_half_away_sql(num: str, den: str) -> str:
    return f"({_sign(num)} * ((2 * abs({num}) + ({den})) div (2 * ({den}))))"


def ratio_half_away(num: str, den: str) -> Column:
    """``num / den`` rounded to a whole number, halves away from zero; ``den > 0``."""
    return F.expr(ratio_half_away_sql(num, den))


def ratio_half_even_sql(num: str, den: str) -> str:
    q = f"(abs({num}) div ({den}))"
    twice_rest = f"(2 * (abs({num}) - {q} * ({den})))"
    rounded = (
        f"(CASE WHEN {twice_rest} > ({den}) THEN {q} + 1 "
        f"WHEN {twice_rest} < ({den}) THEN {q} ELSE {q} + pmod({q}, 2) END)"
    )
    return f"({_sign(num)} * {rounded})"


def ratio_half_even(num: str, den: str) -> Column:
    """``num / den`` rounded to a whole number, halves to even; ``den > 0``."""
    return F.expr(ratio_half_even_sql(num, den))


def to_units_sql(c: str, scale: int) -> str:
    return f"CAST(round(({c}) * {10**scale}, 0) AS BIGINT)"


def to_units(c: str, scale: int) -> Column:
    """A measure as a long count of ``10**-scale`` units.

    Exact for values written with at most ``scale`` decimals, such as parsed
    distances ('12.40'); finer values are rounded to the nearest unit.
    """
    return F.expr(to_units_sql(c, scale))


def units_to_decimal(units: str, scale: int, precision: int = 18) -> Column:
    """A long count of ``10**-scale`` units as ``decimal(precision, scale)``."""
    return F.expr(
        f"CAST(CAST(({units}) AS DECIMAL(38,{scale})) / {10**scale} AS DECIMAL({precision},{scale}))"
    )
