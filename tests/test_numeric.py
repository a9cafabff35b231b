"""Exact rounding helpers against a brute-force rational computation."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions.numeric import ratio_half_away, ratio_half_even


def half_away(n, d):
    f = Fraction(n, d)
    a = abs(f)
    q = int(a + Fraction(1, 2))
    return q if f >= 0 else -q


def half_even(n, d):
    return round(Fraction(n, d))  # Python rounds a Fraction half to even


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=50, max_size=200))
def test_ratio_rounding_matches_fractions(spark, pairs):
    pairs = pairs + [(5, 2), (-5, 2), (7, 2), (-7, 2), (1, 2), (0, 3), (3, 6), (45, 2), (-45, 2)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select(
        "n", "d", ratio_half_away("n", "d"), ratio_half_even("n", "d")
    ).collect()
    for n, d, away, even in rows:
        assert away == half_away(n, d), (n, d)
        assert even == half_even(n, d), (n, d)
