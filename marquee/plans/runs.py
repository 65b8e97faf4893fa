"""Runnable sink and job runs over a tables folder.

Each run works in a new folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``): the stored table starts as a copy of the
folder's ``title_store``, and every file a run writes lands there.  Each
returns the written data read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import analytics, cleaning
from marquee.plans import feed, jobs, models
from marquee.plans.tables import load
from marquee.schema import CATALOGUE_COLUMNS
from marquee.sources import report as report_io
from marquee.sources import store
from marquee.sources.csv import read_csv, write_csv
from marquee.workspace import materialize, new_run_folder

logger = logging.getLogger(__name__)


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_and_log(load(spark, tables_dir, "title_feed"))


def _store_copy(spark: SparkSession, tables_dir: str, folder: str) -> str:
    return jobs.copy_table(load(spark, tables_dir, "title_store"), f"{folder}/store")


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned feed as CSV and read it back with the cleaned schema."""
    folder = new_run_folder(spark, "csv_sink")
    cleaned = _cleaned(spark, tables_dir)
    write_csv(cleaned, f"{folder}/cleaned_csv")
    return read_csv(spark, f"{folder}/cleaned_csv", schema=cleaned.schema, null_tokens=())


def _store_run(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    folder = new_run_folder(spark, f"store_{mode}")
    path = _store_copy(spark, tables_dir, folder)
    try:
        store.write_table(_cleaned(spark, tables_dir), path, mode, columns=CATALOGUE_COLUMNS)
    except ValueError as exc:
        if mode != "fail":
            raise
        logger.info("fail mode: %s", exc)
    return store.read_table(spark, path)


def store_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_run(spark, tables_dir, "replace")


def store_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_run(spark, tables_dir, "append")


def store_fail_if_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_run(spark, tables_dir, "fail")


def seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "seed_load")
    cleaned = _cleaned(spark, tables_dir)
    write_csv(cleaned, f"{folder}/seed_csv")
    return models.seed_load(spark, f"{folder}/seed_csv", f"{folder}/seed", cleaned.schema)


def materialize_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "materialize_model")
    cleaned = _cleaned(spark, tables_dir)
    write_csv(cleaned, f"{folder}/seed_csv")
    seed = models.seed_load(spark, f"{folder}/seed_csv", f"{folder}/seed", cleaned.schema)
    return models.materialize_models(spark, seed, "stg_titles", f"{folder}/mart")


def report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "report_json")
    path = f"{folder}/report.json"
    report_io.write_report_json(analytics.summary_report(_cleaned(spark, tables_dir)), path)
    return report_io.read_report_json(spark, path)


def build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models from the cleaned CSV and the six test results (failures reported, not raised)."""
    folder = new_run_folder(spark, "build_models")
    return models.build_models(spark, _cleaned(spark, tables_dir), folder, fail_on_test_failure=False)


def _outputs(folder: str) -> jobs.DailyOutputs:
    return jobs.DailyOutputs(f"{folder}/cleaned_csv", f"{folder}/store", f"{folder}/report.json")


def run_daily_job(spark: SparkSession, tables_dir: str, mode: str = "replace") -> DataFrame:
    folder = new_run_folder(spark, "run_daily_job")
    _store_copy(spark, tables_dir, folder)
    return jobs.run_daily_job(spark, load(spark, tables_dir, "title_feed"), _outputs(folder), mode=mode)


def scheduled_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "scheduled_daily_run")
    _store_copy(spark, tables_dir, folder)
    return jobs.scheduled_daily_run(load(spark, tables_dir, "title_feed"), f"{folder}/cleaned", _outputs(folder))


def daily_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "daily_replay")
    return jobs.daily_replay(
        spark, load(spark, tables_dir, "title_feed"), load(spark, tables_dir, "title_store"), folder
    )


def reports_by_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drop day's report, computed once, written as one JSON per day and returned."""
    folder = new_run_folder(spark, "reports_by_drop")
    raw = load(spark, tables_dir, "title_feed")
    cleaned = cleaning.clean_titles(raw, group_by=["drop_date"])
    reports = materialize(analytics.reports_for_groups(raw.select("drop_date").distinct(), cleaned, ["drop_date"]))
    report_io.write_reports_json(reports, f"{folder}/reports", "drop_date")
    return reports


def report_json_by_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drop day's report read back from its JSON file."""
    folder = new_run_folder(spark, "report_json_by_drop")
    report_io.write_reports_json(feed.reports_by_drop(spark, tables_dir), f"{folder}/reports", "drop_date")
    return report_io.read_reports_json(spark, f"{folder}/reports", "drop_date", "date")


def merge_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after the latest delivery of each entry has replaced its stored rows."""
    folder = new_run_folder(spark, "merge_catalogue")
    path = _store_copy(spark, tables_dir, folder)
    return jobs.merge_catalogue(load(spark, tables_dir, "title_feed"), path, f"{folder}/without_show_id")


def undo_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after the cleaned feed, appended by mistake, was taken out of it again."""
    path = _store_copy(spark, tables_dir, new_run_folder(spark, "undo_append"))
    return jobs.undo_append(cleaning.clean_titles(load(spark, tables_dir, "title_feed")).select(*CATALOGUE_COLUMNS), path)


def table_write_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store mode applied to a fresh copy of the stored table: outcome and sizes.

    One row per mode (replace, append, fail): whether the write raised a
    value error, and the stored rows before and after.
    """
    cleaned = _cleaned(spark, tables_dir)
    rows = []
    for mode in ("replace", "append", "fail"):
        folder = new_run_folder(spark, f"table_write_modes_{mode}")
        path = _store_copy(spark, tables_dir, folder)
        before = store.read_table(spark, path).count()
        raised = False
        try:
            store.write_table(cleaned, path, mode, columns=CATALOGUE_COLUMNS)
        except ValueError:
            raised = True
        rows.append((mode, raised, before, store.read_table(spark, path).count()))
    return spark.createDataFrame(rows, "mode string, raised_value_error boolean, rows_before bigint, rows_after bigint")


def run_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run in append mode with the example queries; their row counts.

    One row per example query over the stored table after the run, in the
    order the run executes them.
    """
    folder = new_run_folder(spark, "run_pipeline")
    _store_copy(spark, tables_dir, folder)
    jobs.run_daily_job(spark, load(spark, tables_dir, "title_feed"), _outputs(folder), mode="append")
    counts = [(name, df.count()) for name, df in jobs.examples_step(spark, f"{folder}/store").items()]
    return spark.createDataFrame(counts, "query string, row_count bigint")
