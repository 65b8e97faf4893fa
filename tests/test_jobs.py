import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.cleaning import clean_titles
from marquee.plans import jobs
from marquee.schema import CATALOGUE_COLUMNS
from marquee.streaming import feed_stream

FEED = ("row_id bigint, source_file string, line_no bigint, drop_date date, landed_at timestamp, show_id string, "
        "type string, title string, director string, cast_members string, country string, date_added string, "
        "release_year string, rating string, duration string, listed_in string, description string")


def feed_rows(n_days=3, per_day=6):
    # Invented feed rows, made up for the tests.
    rows, rid = [], 0
    for d in range(n_days):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=d)
        landed = dt.datetime(2025, 1, 1 + d, 6) + (dt.timedelta(days=5) if d == 1 else dt.timedelta())
        for i in range(per_day):
            rid += 1
            title = None if i == 5 else ("L" if i == 4 and d in (1, 2) else f"T{i % 4}")
            rows.append((rid, f"f{d}.csv", i + 1, day, landed, f"s{rid}", "Movie" if i % 2 else "TV Show", title,
                         "", "", "Japan" if i % 3 else None, "January 5, 2021", "2019", "PG", "90 min", "g", "d"))
    return rows


def test_scheduled_run_can_be_repeated_from_any_task(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), FEED)
    out = jobs.DailyOutputs(os.path.join(scratch, "csv"), os.path.join(scratch, "store"), os.path.join(scratch, "r.json"))
    cleaned = os.path.join(scratch, "cleaned")
    expected = clean_titles(feed).count()
    assert tuple(jobs.reconcile_task(feed, cleaned).first()) == (18, 0, 18)
    jobs.clean_task(feed, cleaned, out.csv_path)  # a run that stopped after its first task
    for _ in range(2):
        assert tuple(jobs.scheduled_daily_run(feed, cleaned, out).first()) == (18, expected, 18 - expected)
        assert spark.read.parquet(out.store_path).count() == expected
    assert os.path.exists(out.report_path)


def test_daily_job_modes(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), FEED)
    out = jobs.DailyOutputs(os.path.join(scratch, "csv"), os.path.join(scratch, "store"), os.path.join(scratch, "r.json"))
    n = clean_titles(feed).count()
    assert jobs.run_daily_job(spark, feed, out).count() == n
    assert jobs.run_daily_job(spark, feed, out, mode="append").count() == 2 * n
    with pytest.raises(ValueError):
        jobs.run_daily_job(spark, feed, out, mode="fail")
    with pytest.raises(ValueError):
        jobs.run_daily_job(spark, feed, out, mode="merge")
    assert spark.read.parquet(out.store_path).count() == 2 * n


def test_daily_replay_resumes(spark, scratch):
    feed = spark.createDataFrame(feed_rows(n_days=4), FEED)
    initial = feed.limit(0).select(*[F.lit(None).cast("string").alias(c) for c in CATALOGUE_COLUMNS])
    full = jobs.daily_replay(spark, feed, initial, os.path.join(scratch, "a"), write_day_outputs=False)
    jobs.daily_replay(spark, feed, initial, os.path.join(scratch, "b"), days_per_job=1, max_jobs=2,
                      write_day_outputs=False)
    resumed = jobs.daily_replay(spark, feed, initial, os.path.join(scratch, "b"), days_per_job=1,
                                write_day_outputs=False)
    assert sorted(full.collect(), key=str) == sorted(resumed.collect(), key=str)
    per_day = sum(clean_titles(feed.where(F.col("drop_date") == d)).count()
                  for d in [r[0] for r in feed.select("drop_date").distinct().collect()])
    assert full.count() == per_day


def test_stream_keep_first_by_arrival_and_batch_cuts(spark, scratch):
    rows = feed_rows()
    feed = spark.createDataFrame(rows, FEED)
    results = []
    for waves in (1, 3):
        folder = os.path.join(scratch, f"w{waves}")
        landing, out = os.path.join(folder, "landing"), os.path.join(folder, "out")
        days = sorted({r[4] for r in rows})
        groups = [days] if waves == 1 else [[d] for d in days]
        for group in groups:
            feed.where(F.col("landed_at").isin(group)).write.mode("append").parquet(landing)
            q = feed_stream.start_clean_feed(spark.readStream.schema(feed.schema).parquet(landing), out,
                                             os.path.join(folder, "ckpt"))
            q.awaitTermination()
        results.append(sorted(r.row_id for r in spark.read.parquet(out).collect()))
    assert results[0] == results[1]
    kept = results[0]
    # Day 1's file landed after day 2's, so its row of title L is dropped despite its lower row id.
    assert 17 in kept and 11 not in kept


def test_stream_restarts_add_nothing_twice(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), FEED)
    landing, out, store_path = (os.path.join(scratch, n) for n in ("landing", "out", "store"))
    feed.write.parquet(landing)
    initial = feed.limit(0).select(*[F.lit(None).cast("string").alias(c) for c in CATALOGUE_COLUMNS])
    initial.withColumn("batch", F.lit("initial")).write.partitionBy("batch").parquet(store_path)
    for _ in range(3):
        source = spark.readStream.schema(feed.schema).parquet(landing)
        feed_stream.start_clean_feed(source, out, os.path.join(scratch, "ckpt_clean")).awaitTermination()
        source = spark.readStream.schema(feed.schema).parquet(landing)
        feed_stream.start_store_append(source, store_path, os.path.join(scratch, "ckpt_store")).awaitTermination()
    kept = spark.read.parquet(out)
    assert kept.count() == kept.select("row_id").distinct().count() == kept.groupBy("title", "date_added").count().count()
    per_file = sum(clean_titles(feed.where(F.col("source_file") == f)).count()
                   for f in [r[0] for r in feed.select("source_file").distinct().collect()])
    assert feed_stream.read_stored(spark, store_path).count() == per_file


def test_a_repeated_stream_batch_adds_nothing_and_keeps_its_state(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), FEED)
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))

    def run():
        source = spark.readStream.schema(feed.schema).parquet(landing)
        feed_stream.start_clean_feed(source, out, ckpt).awaitTermination()
        return sorted(r.row_id for r in spark.read.parquet(out).collect())

    feed.write.parquet(landing)
    kept = run()
    files = spark.read.parquet(out).inputFiles()
    # As after a failure between the write and its commit: the batch is written but not marked as done.
    os.remove(os.path.join(ckpt, "commits", "0"))
    os.remove(os.path.join(ckpt, "commits", ".0.crc"))
    assert run() == kept and spark.read.parquet(out).inputFiles() == files
    feed.withColumn("row_id", F.col("row_id") + 1000).write.mode("append").parquet(landing)
    assert run() == kept


def test_replay_keeps_every_days_report(spark, scratch):
    # Made-up feed; the third day has no titles.
    feed = spark.createDataFrame(feed_rows(n_days=4), FEED)
    feed = feed.withColumn("title", F.when(F.col("drop_date") != dt.date(2025, 1, 3), F.col("title")))
    initial = feed.limit(0).select(*[F.lit(None).cast("string").alias(c) for c in CATALOGUE_COLUMNS])
    jobs.daily_replay(spark, feed, initial, scratch, days_per_job=1, max_jobs=2)
    jobs.daily_replay(spark, feed, initial, scratch, days_per_job=1)
    found = spark.read.text(os.path.join(scratch, "reports"), wholetext=True)
    assert {r.drop_date.day for r in found.collect()} == {1, 2, 3, 4}


def test_two_streams_share_a_store(spark, scratch):
    feed = spark.createDataFrame(feed_rows(n_days=1), FEED)
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    feed.write.parquet(landing)
    n = clean_titles(feed).count()
    for turn in (1, 2):
        stream = spark.readStream.schema(feed.schema).parquet(landing)
        feed_stream.start_store_append(stream, table, os.path.join(scratch, f"checkpoint{turn}")).awaitTermination()
        assert spark.read.parquet(table).count() == turn * n
