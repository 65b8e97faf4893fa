"""Jobs over delivered export files held record by record (``feed_records``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import cleaning
from marquee.plans import jobs
from marquee.plans.tables import load, table_path
from marquee.schema import EXPORT_COLUMNS, REQUIRED_COLUMNS
from marquee.sources import csv
from marquee.workspace import materialize, new_run_folder

logger = logging.getLogger(__name__)

RECORDS = "feed_records"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv.read_records_table(spark, table_path(tables_dir, RECORDS))


def scan(spark: SparkSession, tables_dir: str) -> csv.RecordScan:
    return csv.scan_records(records(spark, tables_dir), EXPORT_COLUMNS)


def report_failed_files(spark: SparkSession, failures: DataFrame) -> str:
    """Write every failed file with its reason to a new table and log where it is and how many there are."""
    path = f"{new_run_folder(spark, 'failed_files')}/failed_files"
    failures.write.parquet(path)
    n = spark.read.parquet(path).count()
    if n:
        logger.warning("%d export files failed; file names and reasons are in %s", n, path)
    return path


def _reported_scan(spark: SparkSession, tables_dir: str) -> csv.RecordScan:
    """Parse the records; the small per-file status is computed once for the rows and the report."""
    recs = records(spark, tables_dir)
    result = csv.scan_records(recs, EXPORT_COLUMNS, status=materialize(csv.file_status(recs)))
    report_failed_files(spark, result.failures)
    return result


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every export file that parses, all values as text; failed files are reported."""
    return _reported_scan(spark, tables_dir).rows


def csv_infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv.infer_types(scan(spark, tables_dir).rows, EXPORT_COLUMNS)


def clean_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files read as CSV, then cleaned in (file name, record number) order; failed files are reported."""
    return cleaning.clean_and_log(_reported_scan(spark, tables_dir).rows, order_by=("file_name", "record_no"))


def import_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after every readable export file was cleaned on its own and appended; failed files are reported."""
    recs = records(spark, tables_dir)
    status = materialize(csv.file_status(recs, required=REQUIRED_COLUMNS))
    report_failed_files(spark, csv.failed_files(status))
    rows = csv.rows_of_files(recs, status).withColumnRenamed("cast", "cast_members")
    folder = new_run_folder(spark, "import_export_files")
    return jobs.import_files(csv.readable_files(status), rows, load(spark, tables_dir, "title_store"), folder)


def failed_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per export file that does not parse, with the reason."""
    return scan(spark, tables_dir).failures
