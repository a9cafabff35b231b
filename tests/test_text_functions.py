"""Parsing of missing values, id lists and measures on hand-built odd rows."""

from pyspark.sql import functions as F

from tillroll.functions.text import is_missing, is_raw_missing, parse_id_list, parse_measure


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_is_missing_spellings(spark):
    values = [None, "", "  ", "null", "NULL", " Null ", "nan", "NaN", "0", "x", "null7"]
    got = [r[0] for r in one_col(spark, values).select(is_missing("v")).collect()]
    assert got == [True, True, True, True, True, True, True, True, False, False, False]


def test_is_raw_missing_is_exact(spark):
    values = [None, "", "null", "NULL", " ", "NaN", " null"]
    got = [r[0] for r in one_col(spark, values).select(is_raw_missing("v")).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_parse_id_list_keeps_order_and_repeats(spark):
    values = ["4", "4, 9", "4,9", " 7 ", "4, 4", "9,,x, 2", "null", "NaN", "", None, "0, 35, 51", "-3, 5", "1.5, 6"]
    got = [r[0] for r in one_col(spark, values).select(parse_id_list("v")).collect()]
    assert got == [
        [4], [4, 9], [4, 9], [7], [4, 4], [9, 2], [], [], [], [], [0, 35, 51], [5], [6],
    ]


def test_parse_id_list_long_list(spark):
    text = ", ".join(str(i % 30 + 1) for i in range(39))
    got = one_col(spark, [text]).select(parse_id_list("v")).first()[0]
    assert got == [i % 30 + 1 for i in range(39)]


def test_parse_measure(spark):
    # Made up for the test, including deliberately malformed measures.
    values = ["18km", "7.5 km", "12.40", "7 KM", "5kms", "km", "1.2.3", "-5km", "31 minutes", "22mins", "0", None, "about 20 minutes"]
    got = [r[0] for r in one_col(spark, values).select(parse_measure("v")).collect()]
    assert got == [18.0, 7.5, 12.4, 7.0, 5.0, None, None, 5.0, 31.0, 22.0, 0.0, None, 20.0]


def test_parse_id_list_never_null(spark):
    df = one_col(spark, [None, "", "null", "4"]).select(parse_id_list("v").alias("ids"))
    assert df.where(F.col("ids").isNull()).count() == 0
