"""Column expressions for messy operational text: missing values, id lists, measures.

Each helper takes a SQL expression (usually a column name) and returns a Column
built from one SQL expression string, which Spark parses once; the ``*_sql`` forms
return the string itself for composing larger expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value once trimmed and lower-cased.
MISSING_TOKENS = ("", "null", "nan")
# Exact, untrimmed, case-sensitive spellings the raw profile counts as missing.
RAW_MISSING_TOKENS = ("", "null")
# A comma-separated item that is all digits once surrounding spaces are trimmed.
ID_ITEM_PATTERN = r"(?:^|,) *([0-9]+) *(?=,|$)"


def _in(tokens: tuple[str, ...]) -> str:
    return ", ".join(f"'{t}'" for t in tokens)


def is_missing_sql(c: str) -> str:
    return f"(({c}) IS NULL OR lower(trim({c})) IN ({_in(MISSING_TOKENS)}))"


def is_missing(c: str) -> Column:
    """NULL, or text that trims to '', 'null' or 'nan' in any case. Never NULL itself."""
    return F.expr(is_missing_sql(c))


def is_raw_missing_sql(c: str) -> str:
    return f"(({c}) IS NULL OR ({c}) IN ({_in(RAW_MISSING_TOKENS)}))"


def is_raw_missing(c: str) -> Column:
    """NULL, or exactly '' or 'null' (untrimmed, case-sensitive). Never NULL itself."""
    return F.expr(is_raw_missing_sql(c))




def parse_id_list_sql(c: str) -> str:
    return (
        f"coalesce(array_compact(try_cast(regexp_extract_all({c}, '{ID_ITEM_PATTERN}', 1) "
        "AS array<int>)), CAST(array() AS array<int>))"
    )


def parse_id_list(c: str) -> Column:
    """Comma-separated ids as ``array<int>`` in list order, repeats kept.

    Items are trimmed of spaces; empty items and items that are not all digits are
    dropped, as are ids too large for an int. Missing text (NULL, '', 'null',
    'nan') has no digit items, so it gives an empty array, never NULL. One regular
    expression pass extracts the items; no per-element lambda runs.
    """
    return F.expr(parse_id_list_sql(c))


def measure_digits_sql(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9.]', '')"


def parse_measure_sql(c: str) -> str:
    return f"try_cast({measure_digits_sql(c)} AS double)"


def parse_measure(c: str) -> Column:
    """A measure typed with units ('7.5 km', '22mins') as a double.

    Keeps only digits and dots and reads the rest as a number. NULL when the text is
    NULL, nothing remains, or the remainder is not a number ('1.2.3'). Signs are lost
    and units are not converted.
    """
    return F.expr(parse_measure_sql(c))


def measure_parses(c: str) -> Column:
    """True when the digits and dots of present text read as a number and no minus sign."""
    return F.expr(f"({parse_measure_sql(c)} IS NOT NULL AND NOT contains({c}, '-'))")


def without_zone(moment: dt.datetime) -> Column:
    """A clock time as ``timestamp_ntz``, the same in every session time zone."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
