"""The daily catalogue jobs and their sinks.

``run_daily_job`` is the command-line run: clean the day's feed, write it as
CSV, store it, write the JSON report, show the stored top ten and optionally
run the example queries.  Every step is also a function of the previous
step's output.  The cleaned rows are computed once into the shared
checkpoint folder, so each sink reads them instead of recomputing them.

``scheduled_daily_run`` is the same work as tasks that hand on a typed table and
can be repeated by whatever schedules them.

``daily_replay`` appends one cleaned drop day at a time; each day is a
partition written with dynamic overwrite and recorded in a ledger, so a
replay that stops and resumes stores every day exactly once.
``import_files`` does the same for delivered files, with one partition per delivery day.

``merge_catalogue`` brings a stored table up to date with the latest delivery
of each entry.  ``undo_append`` takes a batch that was appended by mistake out again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import analytics, cleaning, history
from marquee.plans.stored import EXAMPLE_QUERIES
from marquee.schema import CATALOGUE_COLUMNS
from marquee.sources import report as report_io
from marquee.sources import store
from marquee.sources.csv import write_csv
from marquee.workspace import materialize

logger = logging.getLogger(__name__)


# --- steps of the daily run -------------------------------------------------

def clean_step(feed: DataFrame) -> DataFrame:
    """Clean the feed and compute it once into the shared checkpoint folder."""
    return cleaning.clean_and_log(feed)


def export_step(cleaned: DataFrame, csv_path: str) -> None:
    """Write the cleaned rows as a headed CSV folder, replacing the old one."""
    write_csv(cleaned, csv_path)


def store_step(cleaned: DataFrame, store_path: str, mode: str = "replace") -> DataFrame:
    """Store the twelve catalogue columns with ``mode``; return the stored table."""
    store.write_table(cleaned, store_path, mode, columns=CATALOGUE_COLUMNS)
    return store.read_table(cleaned.sparkSession, store_path)


def report_step(cleaned: DataFrame, report_path: str) -> str:
    """Write the summary report of the cleaned rows as JSON; return its text."""
    return report_io.write_report_json(analytics.summary_report(cleaned), report_path)


def stored_top_countries(stored: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` countries by non-null titles over the whole stored table, null group kept."""
    return analytics.top_values(stored, "country", k=k, count_col="title_count", count_of="title", keep_null=True)


def show_top_countries(stored: DataFrame) -> None:
    """Print the stored top ten, one country per line."""
    for row in stored_top_countries(stored).collect():
        print(f"{row['rank']:>2}  {row['country']}  {row['title_count']}")


def examples_step(spark: SparkSession, store_path: str) -> dict[str, DataFrame]:
    """The example queries over the stored table, each logged with its row count."""
    out = {}
    for name, sql in EXAMPLE_QUERIES.items():
        df = store.query_table(spark, store_path, sql.format(view=store.DEFAULT_VIEW))
        logger.info("example %s: %d rows", name, df.count())
        out[name] = df
    return out


@dataclass(frozen=True)
class DailyOutputs:
    csv_path: str
    store_path: str
    report_path: str


def run_daily_job(
    spark: SparkSession,
    feed: DataFrame,
    outputs: DailyOutputs,
    mode: str = "replace",
    show_examples: bool = False,
) -> DataFrame:
    """Clean, export, store, report and show the stored top ten; return the stored table.

    An unknown ``mode`` is a ``ValueError`` before anything runs.  In ``fail``
    mode on an existing table the CSV is already written when the store
    raises, and no report is written.
    """
    store.check_mode(mode)
    cleaned = clean_step(feed)
    export_step(cleaned, outputs.csv_path)
    stored = store_step(cleaned, outputs.store_path, mode)
    report_step(cleaned, outputs.report_path)
    show_top_countries(stored)
    if show_examples:
        examples_step(spark, outputs.store_path)
    return stored


# --- the daily run as separate tasks ----------------------------------------

def clean_task(feed: DataFrame, cleaned_path: str, csv_path: str) -> None:
    """Clean the feed into a typed table at ``cleaned_path`` and write that as CSV."""
    store.write_table(cleaning.clean_and_log(feed), cleaned_path)
    write_csv(store.read_table(feed.sparkSession, cleaned_path), csv_path)


def reconcile_task(feed: DataFrame, cleaned_path: str) -> DataFrame:
    """One row with the numbers of raw, cleaned and dropped rows; without a cleaned table all count as dropped."""
    spark = feed.sparkSession
    kept = 0 if store.table_schema(spark, cleaned_path) is None else store.read_table(spark, cleaned_path).count()
    counts = feed.agg(F.count("*").alias("raw_rows"), F.lit(kept).cast("bigint").alias("cleaned_rows"))
    return counts.withColumn("dropped_rows", F.col("raw_rows") - F.col("cleaned_rows"))


def scheduled_daily_run(feed: DataFrame, cleaned_path: str, outputs: DailyOutputs) -> DataFrame:
    """The daily run in replace mode as tasks that hand on the typed table at ``cleaned_path``.

    Every task replaces its own output and nothing else.  So whatever schedules them may call each on its
    own, and may repeat a task or the whole run after a failure: the results are those of an uninterrupted run.
    """
    spark = feed.sparkSession
    clean_task(feed, cleaned_path, outputs.csv_path)
    store_step(store.read_table(spark, cleaned_path), outputs.store_path)
    report_step(store.read_table(spark, cleaned_path), outputs.report_path)
    return reconcile_task(feed, cleaned_path)


# --- replaying drop days and importing files --------------------------------

PART_COLUMN = "stored_part"
BASE_PART = "initial"


def replay_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The replay store's catalogue rows (every partition and the initial rows)."""
    return spark.read.parquet(store_path).select(*CATALOGUE_COLUMNS)


def _start_store(initial: DataFrame, store_path: str) -> None:
    """Make ``initial`` the first partition of the store, unless there is one already."""
    if store.table_schema(initial.sparkSession, store_path) is None:
        initial.withColumn(PART_COLUMN, F.lit(BASE_PART)).write.partitionBy(PART_COLUMN).parquet(store_path)


def _pending(groups: DataFrame, key: str, folder: str) -> DataFrame:
    """The ``groups`` that the ledger in ``folder`` does not list."""
    try:
        done = groups.sparkSession.read.parquet(f"{folder}/ledger")
    except AnalysisException:
        return groups
    return groups.join(done.select(key), key, "left_anti")


def _write_outputs(groups: DataFrame, cleaned: DataFrame, key: str, folder: str) -> None:
    """Write each group's CSV folder and report; one that is written again replaces only itself."""
    write_csv(cleaned.hint("rebalance", key), f"{folder}/csv", partition_by=key)
    report_io.write_reports_json(analytics.reports_for_groups(groups, cleaned, [key]), f"{folder}/reports", key)


def _store_parts(rows: DataFrame, store_path: str) -> None:
    """Store ``rows``, replacing the parts (``PART_COLUMN``) that they belong to."""
    writer = rows.hint("rebalance", PART_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PART_COLUMN).parquet(store_path)


def daily_replay(
    spark: SparkSession,
    feed: DataFrame,
    initial: DataFrame,
    folder: str,
    days_per_job: int | None = None,
    max_jobs: int | None = None,
    write_day_outputs: bool = True,
) -> DataFrame:
    """Append each drop day's cleaned rows to a store that starts as ``initial``.

    Each day is cleaned on its own (format choice and keep-first within the
    day).  Pending days are processed in ascending order, ``days_per_job``
    days per Spark job (all at once by default); each day lands in its own
    partition with dynamic overwrite and is then recorded in the ledger, so
    a rerun after a stop neither skips nor doubles a day.  ``max_jobs`` stops
    early, as an interrupted replay would.  With ``write_day_outputs`` each
    day also gets its CSV folder and JSON report.
    """
    _start_store(initial.select(*CATALOGUE_COLUMNS), f"{folder}/store")
    days = _pending(feed.select("drop_date").distinct(), "drop_date", folder)
    pending = [r["drop_date"] for r in days.orderBy("drop_date").collect()]
    step = days_per_job or max(len(pending), 1)
    for job, start in enumerate(range(0, len(pending), step)):
        if max_jobs is not None and job >= max_jobs:
            break
        chunk = pending[start:start + step]
        rows = feed.where(F.col("drop_date").isin(chunk))
        cleaned = materialize(cleaning.clean_titles(rows, group_by=["drop_date"]))
        part = F.concat(F.lit("drop_date-"), F.col("drop_date").cast("string")).alias(PART_COLUMN)
        _store_parts(cleaned.select(*CATALOGUE_COLUMNS, part), f"{folder}/store")
        groups = spark.createDataFrame([(d,) for d in chunk], "drop_date date")
        if write_day_outputs:
            _write_outputs(groups, cleaned, "drop_date", folder)
        groups.write.mode("append").parquet(f"{folder}/ledger")
    return replay_store(spark, f"{folder}/store")


def _rows_beside(stored: DataFrame, files: DataFrame) -> DataFrame:
    """The ``stored`` rows in the parts that ``files`` (``file_name``, ``PART_COLUMN``) belong to, without those of the files themselves.

    The short list of files goes to the rows: a part may hold most of the store, and would fill one task if rows met by part.
    The initial rows are a part of their own, which no file belongs to.
    """
    delivered = stored.where(F.col(PART_COLUMN) != BASE_PART)
    beside = delivered.join(F.broadcast(files.select(PART_COLUMN).distinct()), PART_COLUMN, "left_semi")
    return beside.join(F.broadcast(files.select("file_name")), "file_name", "left_anti")


def import_files(files: DataFrame, rows: DataFrame, initial: DataFrame, folder: str) -> DataFrame:
    """Clean each delivered file on its own and append it to a store that starts as ``initial``.

    ``files`` names the files in ``file_name``; ``rows`` holds their rows with ``record_no`` for the
    order in the file.  All pending files run as one job; each gets its CSV folder and JSON report
    in ``folder``.  The store has one part per delivery day (the date in the file's path), with the file's name in a column.  Files
    listed in the ledger are left alone, and a day's part is replaced as a whole, its earlier files' rows included, so a
    run that stops and resumes skips none and stores none twice.  Prints the stored top ten.
    """
    spark, path = files.sparkSession, f"{folder}/store"
    _start_store(initial.select("*", F.lit(None).cast("string").alias("file_name")), path)
    pending = materialize(_pending(files.select("file_name"), "file_name", folder))
    cleaned = materialize(cleaning.clean_titles(
        rows.join(pending, "file_name", "left_semi"), order_by=("record_no",), group_by=["file_name"]))
    day = F.regexp_extract("file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    part = F.concat(F.lit("delivered-"), F.coalesce(F.nullif(day, F.lit("")), F.lit("undated"))).alias(PART_COLUMN)
    columns = [*CATALOGUE_COLUMNS, "file_name", PART_COLUMN]
    # Written elsewhere first, as the parts that they come from are about to be replaced.
    earlier = materialize(_rows_beside(spark.read.parquet(path), pending.select("file_name", part)).select(*columns))
    _store_parts(cleaned.select(*columns[:-1], part).unionByName(earlier), path)
    _write_outputs(pending, cleaned, "file_name", folder)
    pending.write.mode("append").parquet(f"{folder}/ledger")
    stored = replay_store(spark, path)
    show_top_countries(stored)
    return stored


# --- merging corrections ------------------------------------------------------

def merge_catalogue(feed: DataFrame, store_path: str, unmatched_path: str) -> DataFrame:
    """Replace the stored rows of every delivered ``show_id`` by its latest cleaned row; return the table.

    The latest row has the highest (``drop_date``, ``row_id``).  An entry that the table lacks is added;
    stored rows of other entries, or without a ``show_id``, stay.  Delivered rows without a ``show_id``
    match nothing: they are written to ``unmatched_path`` and their number is logged.  Merging the same feed
    again changes nothing.  The table before the merge is kept beside the new one.
    """
    spark = feed.sparkSession
    rows = materialize(cleaning.clean_values(feed))
    rows.where("show_id is null").write.parquet(unmatched_path)
    unmatched = spark.read.parquet(unmatched_path).count()
    if unmatched:
        logger.warning("%d delivered rows have no show_id; they are in %s", unmatched, unmatched_path)
    latest = history.latest_deliveries(rows)
    table = store.read_table(spark, store_path)
    others = table.join(latest.select("show_id"), "show_id", "left_anti").select(*table.columns)
    current = store.align_to_schema(latest.select(*CATALOGUE_COLUMNS), table.schema)
    before = store.exchange_table(others.unionByName(current), store_path)
    logger.info("the table before the merge is in %s", before)
    return store.read_table(spark, store_path)


def undo_append(batch: DataFrame, store_path: str) -> DataFrame:
    """Take one equal stored row out of the table for each row of ``batch``; return the table.

    Rows are equal if all stored columns are, nulls included.  Batch rows that the table lacks take nothing away, and
    repeats that other runs stored stay.  A run that fails leaves the table as it was; the one before is kept beside it.
    """
    spark = batch.sparkSession
    table = store.read_table(spark, store_path)
    # Equal rows are counted on both sides, in their tasks first, so a row that is stored very often stays small.
    before = store.exchange_table(table.exceptAll(store.align_to_schema(batch, table.schema)), store_path)
    logger.info("the table before the batch was taken out is in %s", before)
    return store.read_table(spark, store_path)


def copy_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a fresh stored table at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path
