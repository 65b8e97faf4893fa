"""Edge cases of reading, storing and reporting; all rows are made up for the tests."""

import logging
import os
import threading

import pytest
from pyspark.sql import functions as F

from marquee.functions.dates import parse_with_format
from marquee.operators.analytics import bar_widths
from marquee.operators.cleaning import clean_titles
from marquee.operators.quality import ModelTestFailure, Validation
from marquee.plans import exports, models
from marquee.plans import feed as titles
from marquee.sources import report, store
from marquee.sources.csv import infer_types, parse_record, read_csv


@pytest.mark.parametrize("record, fields", [(",Movie,Title", ["", "Movie", "Title"]), ("", [""]), (",", ["", ""]), ('"a,b",c', ["a,b", "c"]), ('"",x', ["", "x"])])
def test_record_fields(spark, record, fields):
    assert spark.range(1).select(parse_record(F.lit(record))).first()[0] == fields


def test_line_break_after_a_value_does_not_parse(spark):
    row = spark.createDataFrame([("2021-01-05 10:00:00\n", "2019\n")], "d string, n string")
    assert row.select(parse_with_format(F.col("d"), "yyyy-MM-dd HH:mm:ss")).first()[0] is None
    assert clean_titles(row.select(F.lit(1).alias("row_id"), F.lit("t").alias("title"), F.lit("m").alias("type"), F.lit("c").alias("country"), F.col("n").alias("release_year"), F.col("d").alias("date_added"))).first().date_added is None
    assert infer_types(row, ["n"]).first().inferred_type == "string"


def test_bar_width_is_exact(spark):
    rows = bar_widths(spark.createDataFrame([("a", 15), ("b", 11)], "country string, n long")).collect()
    assert {r.country: r.width for r in rows} == {"a": 300, "b": 220}


@pytest.mark.parametrize("name", ["table", "a table"])
def test_replace_from_itself_is_refused(spark, scratch, name):
    path = os.path.join(scratch, name)
    spark.range(5).write.parquet(path)
    table = spark.read.parquet(path)
    other = spark.range(2).withColumn("n", table.agg(F.max("id")).scalar())
    for rows in (table.where("id > 2"), spark.read.parquet("file:" + path), other):
        for target in (path, "file:" + path, "file://" + path):
            with pytest.raises(ValueError, match="refusing"):
                store.write_table(rows, target)
    assert spark.read.parquet(path).count() == 5


def test_csv_file_is_read_cleaned_and_stored(spark, scratch):
    source = os.path.join(scratch, "in.csv")
    with open(source, "w") as f:
        f.write('title,type,country,release_year,date_added\nA,Movie,first,2019,"January 5, 2021"\nB,Movie,,2020,\nA,Movie,second,2019,"January 5, 2021"\n')
    cleaned = clean_titles(read_csv(spark, source, order_column="row_id"))
    store.write_table(cleaned.drop("row_id"), os.path.join(scratch, "out"))
    rows = spark.read.parquet(os.path.join(scratch, "out")).collect()
    assert {(r.title, r.country) for r in rows} == {("A", "first"), ("B", "Unknown")}


def test_every_failed_file_is_reported(spark, scratch, caplog):
    header = ",".join(exports.EXPORT_COLUMNS)
    rows = [(f"f{i:03}.csv", n, t) for i in range(51) for n, t in ((0, header), (1, "," * 20))]
    spark.createDataFrame([*rows, ("good.csv", 0, header), ("good.csv", 1, "s1,Movie,T")], "file_name string, record_no long, text string").write.parquet(f"{scratch}/feed_records.parquet")
    for job in (exports.csv_scan, exports.clean_feed_files):
        caplog.clear()
        with caplog.at_level(logging.WARNING):
            assert job(spark, scratch).count() == 1
        line = next(r.getMessage() for r in caplog.records if "export files failed" in r.getMessage())
        assert line.startswith("51 ") and spark.read.parquet(line.split(" in ")[-1]).count() == 51


def test_report_is_one_file_read_back_by_the_same_path(spark, scratch, feed):
    from marquee.operators.analytics import summary_report

    path = os.path.join(scratch, "new", "report.json")
    rows = clean_titles(feed([(1, "T", "Movie", "Ünï", "2019", None)]))
    report.write_report_json(summary_report(rows), path)
    assert os.path.isfile(path)
    assert report.read_report_json(spark, path).first().top_10_pays == {"Ünï": 1}


def test_a_line_break_after_a_space_stays(spark):
    seed = spark.createDataFrame([("s1", " T ", "Movie", "India \n", 2019, None, "", ""), ("s2", "U", "Movie", "India ", 2019, None, "", "")],
                                 "show_id string, title string, type string, country string, release_year long, date_added timestamp_ntz, listed_in string, description string")
    staging = models.staging_titles(seed)
    assert {(r.title, r.country) for r in staging.collect()} == {("T", "India \n"), ("U", "India")}
    assert {r.country for r in models.mart_by_country(staging).collect()} == {"India \n", "India"}


def test_validation_is_logged_after_each_complete_run(spark, scratch, feed, caplog):
    feed([(1, "T", "Short", "X", "2031", None), (2, "U", "Movie", "X", "2019", None)]).write.parquet(f"{scratch}/title_feed.parquet")
    threads = threading.active_count()
    for job in (titles.clean_titles, titles.validate_schema):
        caplog.clear()
        with caplog.at_level(logging.WARNING):
            rows = job(spark, scratch)
            rows.limit(1).collect()
        message = next(r.getMessage() for r in caplog.records if "validation" in r.getMessage())
        assert "type/accepted_values: 1 failures" in message and "release_year/in_range: 1 failures" in message
    for _ in range(4):
        clean_titles(feed([(1, "T", "Movie", "X", "2019", None)]), validation=Validation())
    assert threading.active_count() == threads


def test_models_stay_when_their_tests_fail(spark, scratch, feed, caplog):
    cleaned = clean_titles(feed([(1, "T", "Short", "X", "2019", None)]))
    for c in ("show_id", "listed_in", "description"):
        cleaned = cleaned.withColumn(c, F.lit("x"))
    with caplog.at_level(logging.WARNING), pytest.raises(ModelTestFailure, match="seed.type:accepted_values=1"):
        models.build_models(spark, cleaned, scratch, staging_view="stg_failing")
    assert any("seed.type accepted_values: 1 failures" in r.getMessage() for r in caplog.records)
    assert store.read_table(spark, f"{scratch}/mart").count() == spark.table("stg_failing").count() == 1
