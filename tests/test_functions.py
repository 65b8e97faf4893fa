import datetime as dt
import math

from pyspark.sql import functions as F

from marquee.functions import (
    blank_to_unknown,
    fill_country,
    grade_band,
    parse_decimal_text,
    percent_label,
    score_is_valid,
    trim_space_separators,
    try_cast_iso_timestamp,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_trim_space_separators(spark):
    values = [" Japan ", "  ", "\tTab\t", None, " in ner "]
    out = [r[0] for r in one_column(spark, values).select(trim_space_separators(F.col("v"))).collect()]
    assert out == ["Japan", "", "\tTab\t", None, "in ner"]


def test_country_fills(spark):
    df = one_column(spark, [None, "", "  ", "France"])
    rows = df.select(fill_country(F.col("v")), blank_to_unknown(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [("Unknown", "Unknown"), ("", "Unknown"), ("  ", "  "), ("France", "France")]


def test_percent_label_rounds_half_to_even(spark):
    df = one_column(spark, [0.0625, 0.0, 1.0, 0.123456], "double")
    assert [r[0] for r in df.select(percent_label(F.col("v"))).collect()] == ["6.2%", "0.0%", "100.0%", "12.3%"]


def test_grades_on_band_edges(spark):
    df = one_column(spark, [0.0, 0.6, 0.7, 0.8, 0.9, 1.0, 0.89999, -0.0], "double")
    assert [r[0] for r in df.select(grade_band(F.col("v"))).collect()] == ["F", "D", "C", "B", "A", "A", "B", "F"]


def test_invalid_scores(spark):
    texts = ["-0.1", "1.1", "abc", "nan", None, "inf", "0x1", "1,5", "0.75%", "９０", ""]
    df = one_column(spark, texts).select(parse_decimal_text(F.col("v")).alias("s"))
    rows = df.select("s", score_is_valid(F.col("s")), grade_band(F.col("s"))).collect()
    assert all(not r[1] and r[2] is None for r in rows)


def test_decimal_text(spark):
    texts = [" 0.9 ", ".9", "+0.7", "1e-1", "1.", "5"]
    out = [r[0] for r in one_column(spark, texts).select(parse_decimal_text(F.col("v"))).collect()]
    assert out == [0.9, 0.9, 0.7, 0.1, 1.0, 5.0]


def test_nan_score_is_invalid(spark):
    df = one_column(spark, [math.nan], "double")
    assert df.select(score_is_valid(F.col("v")), grade_band(F.col("v"))).first() == (False, None)


def test_iso_timestamp_cast(spark):
    texts = ["2021-01-05", " 2021-01-05 10:30 ", "2021-01-05T10:30:15.5", "2021-02-30", "January 5, 2021", "2019"]
    out = [r[0] for r in one_column(spark, texts).select(try_cast_iso_timestamp(F.col("v"))).collect()]
    assert out == [dt.datetime(2021, 1, 5), dt.datetime(2021, 1, 5, 10, 30), dt.datetime(2021, 1, 5, 10, 30, 15, 500000),
                   None, None, None]
