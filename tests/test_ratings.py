"""Rating validation rules on hand-built submissions, odd rows included."""

import datetime as dt

from tillroll.operators.ratings import (
    RULES,
    flag_ratings,
    rating_violations,
    runner_rating_summary,
    validated_ratings,
)
from tillroll.sources.schemas import RUNNER_RATINGS


def submissions(spark):
    # Made up for the test; several rows are deliberately malformed.
    rows = [
        (1, 10, 7, 5, "03-01-2021"),
        (2, 10, 7, 4, "2021-01-03"),  # ISO date
        (3, 11, 8, None, None),
        (4, 12, 8, 0, "31-02-2021"),  # out of range, impossible date
        (5, 13, None, 6, ""),  # no courier, out of range, empty date
        (6, 14, 9, 3, "01-02-2021"),
        (6, 15, 9, 2, "01-02-2021"),  # repeated id
        (None, 16, 9, 1, "05-05-2021"),
        (7, None, 9, 10, None),
        (8, 17, 9, 1, "3-1-2021"),  # not dd-MM-yyyy
        (9, 18, 7, 2, "28-02-2021"),
        (9, 18, 7, 2, "28-02-2021"),  # identical row, repeated id
    ]
    return spark.createDataFrame(rows, RUNNER_RATINGS)


def test_accepted_rows(spark):
    got = sorted(tuple(r) for r in validated_ratings(submissions(spark)).collect())
    assert got == [(1, 10, 7, 5, dt.date(2021, 1, 3)), (3, 11, 8, None, None)]


def test_violation_counts(spark):
    got = dict(tuple(r) for r in rating_violations(submissions(spark)).collect())
    assert list(got) == list(RULES) or set(got) == set(RULES)
    assert got == {
        "null_rating_id": 1,
        "null_order_id": 1,
        "null_runner_id": 1,
        "rating_out_of_range": 3,
        "bad_rating_date": 4,
        "duplicate_rating_id": 4,
    }


def test_every_row_is_accepted_or_quarantined(spark):
    flagged = flag_ratings(submissions(spark))
    assert flagged.count() == 12


def test_summary(spark):
    rows = [(1, 10, 7, 5, None), (2, 11, 7, 1, None), (3, 12, 7, None, None), (4, 13, 8, 2, None)]
    df = spark.createDataFrame(rows, "rating_id long, order_id long, runner_id long, rating int, rating_date date")
    got = sorted(tuple(r) for r in runner_rating_summary(df).collect())
    assert got == [(7, 2, 3.0, 1), (8, 1, 2.0, 1)]
