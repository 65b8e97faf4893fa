"""Importing delivered files, merging corrections and per-day report files, on rows made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.plans import exports, jobs
from marquee.plans.tables import load
from marquee.schema import CATALOGUE_COLUMNS, REQUIRED_COLUMNS
from marquee.sources import csv, report, store

STORE = ", ".join(f"{c} {dict(date_added='timestamp_ntz', release_year='bigint').get(c, 'string')}" for c in CATALOGUE_COLUMNS)
HEADER = "title,date_added,release_year,country,type"


def entry(show, title):
    return tuple({"show_id": show, "title": title}.get(c) for c in CATALOGUE_COLUMNS)


def titles(df):
    return sorted(((r.show_id, r.title) for r in df.collect()), key=str)


def test_each_file_is_cleaned_alone_and_stored_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = exports.csv_scan(spark, tables).withColumnRenamed("cast", "cast_members")
    want = Counter(load(spark, tables, "title_store").select(*CATALOGUE_COLUMNS).collect())
    for name in [r[0] for r in rows.select("file_name").distinct().collect()]:
        alone = cleaning.clean_titles(rows.where(F.col("file_name") == name), order_by=("record_no",))
        want.update(alone.select(*CATALOGUE_COLUMNS).collect())
    assert Counter(exports.import_export_files(spark, tables).collect()) == want


def test_an_import_resumes_and_reports_files_without_rows(spark, scratch):
    records = spark.createDataFrame([
        ("a", 0, HEADER), ("a", 1, "A,2021-01-05,2019,,Movie"), ("a", 2, "A,2021-01-05,2020,Peru,Movie"),
        ("b", 0, HEADER), ("b", 1, "A,2021-01-05,2019,,Movie"), ("empty", 0, HEADER), ("short", 0, "title,type"), ("short", 1, "A,Movie"),
    ], "file_name string, record_no bigint, text string")
    status = csv.file_status(records, required=REQUIRED_COLUMNS)
    assert [tuple(r) for r in csv.failed_files(status).collect()] == [("short", "header lacks date_added, release_year, country")]
    files = csv.readable_files(status)
    rows = csv.rows_of_files(records, status).withColumnRenamed("cast", "cast_members")
    initial = spark.createDataFrame([entry("s1", "Old")], STORE)
    jobs.import_files(files.where("file_name = 'a'"), rows, initial, scratch)
    for _ in range(2):
        stored = jobs.import_files(files, rows, initial, scratch)
        assert sorted((r.title, r.release_year) for r in stored.select("title", F.coalesce("release_year", F.lit(0)).alias("release_year")).collect()) \
            == [("A", 2019), ("A", 2019), ("Old", 0)]
    found = report.read_reports_json(spark, f"{scratch}/reports", "file_name", "string")
    assert {r.file_name: r.nb_titres for r in found.collect()} == {"a": 1, "b": 1, "empty": 0}


def test_a_merge_replaces_entries_and_can_be_repeated(spark, scratch):
    path = os.path.join(scratch, "my table")
    old = [entry("s1", "A"), entry("s1", "A"), entry("s2", "B"), entry("s2", "B"), entry(None, "N")]
    spark.createDataFrame(old, STORE).write.parquet(path)
    delivered = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), "s1", "A2"), (2, dt.date(2024, 1, 1), "s1", "A1"), (3, dt.date(2024, 1, 1), "s3", "C"),
         (4, dt.date(2024, 1, 1), None, "X"), (5, dt.date(2024, 1, 3), "s2", None)],
        "row_id bigint, drop_date date, show_id string, title string")
    feed = delivered.selectExpr("*", *(f"cast(null as string) AS {c}" for c in CATALOGUE_COLUMNS if c not in delivered.columns))
    want = sorted([("s1", "A2"), ("s2", "B"), ("s2", "B"), ("s3", "C"), (None, "N")], key=str)
    for turn in range(2):
        unmatched = os.path.join(scratch, f"unmatched-{turn}")
        assert titles(jobs.merge_catalogue(feed, path, unmatched)) == want
        assert titles(spark.read.parquet(unmatched)) == [(None, "X")]


def test_a_failed_replace_leaves_every_old_row(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = spark.createDataFrame([entry(f"s{i}", "A") for i in range(20)], STORE).repartition(4)
    store.write_table(rows, path)
    # Half of the new rows are written before one fails.
    broken = rows.withColumn("title", F.when(F.col("show_id") == "s7", F.raise_error(F.lit("made to fail")).cast("string")).otherwise("B"))
    with pytest.raises(Exception, match="made to fail"):
        store.write_table(broken, path, "replace")
    assert titles(store.read_table(spark, path)) == titles(rows)
    store.write_table(rows.limit(3), path, "replace")
    assert store.read_table(spark, path).count() == 3


def test_a_file_that_comes_late_joins_its_day(spark, scratch):
    name = "landing/raw/2025-01-0{}/export_{}.csv".format
    records = spark.createDataFrame([
        (name(1, 1), 0, HEADER), (name(1, 1), 1, "A,2021-01-05,2019,,Movie"), (name(1, 2), 0, HEADER), (name(1, 2), 1, "B,2021-01-05,2019,,Movie"),
        (name(2, 1), 0, HEADER), (name(2, 1), 1, "C,2021-01-05,2019,,Movie"),
    ], "file_name string, record_no bigint, text string")
    status = csv.file_status(records)
    files, rows = csv.readable_files(status), csv.rows_of_files(records, status).withColumnRenamed("cast", "cast_members")
    initial = spark.createDataFrame([entry("s1", "Old")], STORE)
    late = F.col("file_name") == name(1, 2)
    jobs.import_files(files.where(~late), rows.where(~late), initial, scratch)
    stored = jobs.import_files(files, rows.where(late), initial, scratch)
    assert sorted(r.title for r in stored.collect()) == ["A", "B", "C", "Old"]
    assert len([d for d in os.listdir(f"{scratch}/store") if "=" in d]) == 3


def test_a_failed_exchange_leaves_the_table(spark, scratch):
    path = os.path.join(scratch, "table")
    spark.createDataFrame([entry("s1", "A")], STORE).write.parquet(path)
    broken = store.read_table(spark, path).withColumn("title", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        store.exchange_table(broken, path)
    assert titles(store.read_table(spark, path)) == [("s1", "A")]


def test_report_files_keep_text_and_other_days(spark, scratch):
    def write(day, titles_of_day):
        country = 'a "b"\n é'
        reports = spark.createDataFrame([(day, titles_of_day, 1, {country: 1}, {country: 1}, {}, None)],
                                        "drop_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report.REPORT_SCHEMA))
        report.write_reports_json(reports, scratch, "drop_date")
        return country

    write(dt.date(2024, 1, 1), 1)
    write(dt.date(2024, 1, 2), 2)
    country = write(dt.date(2024, 1, 1), 3)
    got = report.read_reports_json(spark, scratch, "drop_date", "date").orderBy("drop_date").collect()
    assert [(r.drop_date.day, r.nb_titres) for r in got] == [(1, 3), (2, 2)]
    assert got[0].top_10_pays == {country: 1} and got[0].taux_date_added_manquante is None


def test_stored_rows_are_not_gathered_by_part(spark):
    stored = spark.createDataFrame(
        [("old", None, "initial"), ("first", "a", "delivered-1"), ("again", "b", "delivered-1"), ("other", "c", "delivered-2")],
        f"title string, file_name string, {jobs.PART_COLUMN} string")
    files = spark.createDataFrame([("b", "delivered-1"), ("d", "delivered-1")], f"file_name string, {jobs.PART_COLUMN} string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        beside = jobs._rows_beside(stored, files)
        assert [r["title"] for r in beside.collect()] == ["first"]
        assert "SortMergeJoin" not in beside._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
