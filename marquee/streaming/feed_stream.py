"""Catalogue files cleaned and summarised as they land.

* :func:`start_clean_feed` cleans each arriving row and keeps, per (title,
  date_added), the first row by arrival (``landed_at``, then ``row_id``).
  The choice is a streaming aggregate by (title, date_added): within a
  micro-batch the earliest arrival of a key wins, and the state store
  remembers every key already kept, so later arrivals are dropped even
  when they carry a lower ``row_id``.  Each micro-batch is one idempotent
  partition write, so each kept row appears exactly once across
  restarts.  Late rows are never dropped for lateness.
* :func:`start_store_append` appends each landed file's cleaned rows to the
  store; each micro-batch is one idempotent partition write.
* :func:`start_summary`, :func:`start_mart`, :func:`start_top_countries` and :func:`start_counts_by_drop`
  keep streaming aggregates in the state store and rewrite their output
  table (and the JSON report) after every micro-batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.dates import parse_with_format
from marquee.functions.nulls import null_if_token, nullify_tokens
from marquee.functions.numbers import coerce_whole_number
from marquee.functions.text import blank_to_unknown, fill_country, trim_space_separators
from marquee.operators import analytics, cleaning
from marquee.plans import models
from marquee.schema import CATALOGUE_COLUMNS
from marquee.sources import report as report_io
from marquee.sources.files import exists

STREAM_DATE_FORMAT = "MMMM d, yyyy"
ARRIVAL_ORDER = ("landed_at", "row_id")


def clean_rows(stream: DataFrame, date_format: str = STREAM_DATE_FORMAT) -> DataFrame:
    """The per-row cleaning steps: null tokens, missing titles, dates, years, country."""
    out = nullify_tokens(stream)
    out = cleaning.drop_null_titles(out)
    return out.withColumns(
        {
            "date_added": parse_with_format(F.col("date_added"), date_format),
            "release_year": coerce_whole_number(F.col("release_year")),
            "country": fill_country(F.col("country")),
        }
    )


def first_arrivals(cleaned: DataFrame) -> DataFrame:
    """Per (title, date_added), the first arrival ever seen and when it and the latest change were taken in.

    A key's first row is chosen within the micro-batch that brings the key.  ``_first_batch`` is that
    batch's time and ``_last_batch`` the latest one's; a row is new where the two are equal.
    """
    timed = cleaned.withColumn("_batch", F.current_timestamp())
    return timed.groupBy(F.col("title").alias("_title"), F.col("date_added").alias("_date_added")).agg(
        F.min_by(F.struct(*cleaned.columns), F.struct("_batch", *ARRIVAL_ORDER)).alias("_row"),
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_last_batch"),
    )


def start_clean_feed(stream: DataFrame, output_path: str, checkpoint_path: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream; kept rows are added to the Parquet folder ``output_path``.

    Each micro-batch has a partition (``batch``) of its own, so a batch repeated after a failure
    adds nothing twice, neither here nor in streams that read the folder.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        new = changed.where("_first_batch = _last_batch").select("_row.*")
        _write_batch(new, output_path, checkpoint_path, batch_id)

    writer = (
        first_arrivals(clean_rows(stream))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("update")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _write_batch(rows: DataFrame, path: str, checkpoint_path: str, batch_id: int) -> None:
    """Write ``rows`` as the partition of one micro-batch of the stream with this checkpoint.

    A partition appears whole or not at all.  One that is there already belongs to a batch that is
    repeated; it stays as it is, since a stream that reads the folder may have taken it in.
    """
    spark = rows.sparkSession
    batch = f"{json.loads(spark.read.text(f'{checkpoint_path}/metadata').first()[0])['id']}-{batch_id}"
    if exists(spark, f"{path}/batch={batch}"):
        # Computed all the same: the state store moves on with every batch.
        rows.write.format("noop").mode("overwrite").save()
        return
    (
        rows.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def start_store_append(stream: DataFrame, store_path: str, checkpoint_path: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each landed file's own cleaned rows to the store at ``store_path``.

    A file's rows must arrive together (one landed file per source file, as
    file sources deliver them), since each file is cleaned on its own within
    the micro-batch that brings it.  Each micro-batch writes a partition of
    its own, so a batch replayed after a restart adds nothing twice; the
    checkpoint records which files were stored.  The partition also names the stream by the id in its
    checkpoint, so another stream into the same store replaces nothing.
    """

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_titles(batch, group_by=["source_file"])
        _write_batch(cleaned.select(*CATALOGUE_COLUMNS), store_path, checkpoint_path, batch_id)

    writer = stream.writeStream.foreachBatch(store_batch).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def summary_counts(kept: DataFrame) -> DataFrame:
    """Streaming counts per (type, country, release_year): rows and null dates."""
    return kept.groupBy("type", "country", "release_year").agg(
        F.count("*").alias("n"), F.count_if(F.col("date_added").isNull()).alias("missing")
    )


def start_summary(kept: DataFrame, table_path: str, report_path: str, checkpoint_path: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the six-field summary of the kept rows current.

    The state store holds counts per (type, country, year); after each
    micro-batch the summary is recomputed from those bounded counts, the
    summary table is replaced and the JSON report rewritten.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        summary = analytics.summary_report(counts, weight_col="n", missing_col="missing")
        summary.write.mode("overwrite").parquet(table_path)
        report_io.write_report_json(counts.sparkSession.read.parquet(table_path), report_path)

    writer = (
        summary_counts(kept).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def mart_counts(kept: DataFrame) -> DataFrame:
    """Streaming country mart of the kept rows, staged as the staging model."""
    staged = kept.select(
        blank_to_unknown(trim_space_separators(F.col("country"))).alias("country"),
        trim_space_separators(F.col("type")).alias("type"),
        models.strict_int("release_year").alias("release_year"),
    )
    t = F.col("type")
    return staged.groupBy("country").agg(
        F.count("*").alias("title_count"),
        F.count_if(t == "Movie").alias("movie_count"),
        F.count_if(t == "TV Show").alias("tv_show_count"),
        F.min("release_year").cast("int").alias("min_release_year"),
        F.max("release_year").cast("int").alias("max_release_year"),
    )


def start_mart(kept: DataFrame, mart_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep the country mart current, replacing the mart table after each micro-batch."""

    def publish(mart: DataFrame, batch_id: int) -> None:
        mart.write.mode("overwrite").parquet(mart_path)

    writer = (
        mart_counts(kept).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_top_countries(stored: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep the ten countries with most titles in a growing store current.

    ``stored`` streams the folder that :func:`start_store_append` writes, rows stored earlier included.
    The state holds one count per country; the table of the ten is replaced after each micro-batch.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        analytics.largest_counts(counts, "country", count_col="title_count").write.mode("overwrite").parquet(table_path)

    writer = (
        stored.groupBy("country").agg(F.count("title").alias("title_count"))
        .writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def drop_counts(stream: DataFrame) -> DataFrame:
    """Streaming per drop day: raw rows, rows without a title, rows from late files."""
    return stream.groupBy("drop_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(null_if_token(F.col("title")).isNull()).alias("null_titles"),
        F.count_if(utc_date(F.col("landed_at")) > F.col("drop_date")).alias("late_rows"),
    )


def start_counts_by_drop(stream: DataFrame, table_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-day counts current; late rows update their own day and are never dropped."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(table_path)

    writer = (
        drop_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_stored(spark: SparkSession, store_path: str) -> DataFrame:
    """The streamed store's catalogue rows."""
    return spark.read.parquet(store_path).select(*CATALOGUE_COLUMNS)
