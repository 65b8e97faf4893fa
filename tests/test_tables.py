"""Jobs over the shared tables against their DuckDB SQL, and plan shape checks."""

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from marquee.operators.cleaning import clean_titles
from marquee.operators.quality import validate_schema
from marquee.plans import exports, feed, grades, runs, stored, titles_sql
from marquee.plans.tables import load

MODULES = (feed, stored, grades, exports, runs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(tables, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


# Most jobs have SQL of their own name; these return what another's states.
SAME_ROWS = {
    "csv_sink": "CLEANED_FEED_SQL",
    "report_json": "SUMMARY_REPORT_SQL",
    "report_json_by_drop": "REPORTS_BY_DROP_SQL",
    "run_daily_job": "STORE_REPLACE_SQL",
    "scheduled_daily_run": "ROW_RECONCILIATION_SQL",
    "seed_load": "CLEANED_FEED_SQL",
}
JOB_SQL = {name[:-4].lower(): name for name in dir(titles_sql) if name.endswith("_SQL")} | SAME_ROWS
LIBRARY_JOBS = sorted(n for n in JOB_SQL if any(hasattr(m, n) for m in MODULES))


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_sql(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    assert bag(job(name)(spark, tables).collect()) == bag(duckdb_rows(tables, getattr(titles_sql, JOB_SQL[name])))


def test_no_python_in_batch_plans(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("clean_titles", "summary_report", "mart_by_country", "validate_schema", "top_countries"):
        rows = clean_titles(load(spark, tables, "title_feed")) if name in ("clean_titles", "validate_schema") else job(name)(spark, tables)
        plan = (validate_schema(rows) if name == "validate_schema" else rows)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_scan_prunes_columns(spark, data_root):
    plan = job("count_by_year")(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan


def test_export_files(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = exports.csv_scan(spark, tables)
    failed = {r.file_name for r in exports.failed_export_files(spark, tables).collect()}
    assert failed and not failed & {r.file_name for r in rows.select("file_name").distinct().collect()}
    cleaned = exports.clean_feed_files(spark, tables)
    keys = cleaned.groupBy("title", "date_added").count().where("count > 1").count()
    assert keys == 0 and cleaned.where("title is null or country is null").count() == 0


def test_reconciliation_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    total = feed.row_reconciliation(spark, tables).first()
    per_file = feed.reconcile_by_file(spark, tables).groupBy().sum("raw_rows", "cleaned_rows", "dropped_rows").first()
    assert tuple(total) == tuple(per_file) and total.dropped_rows >= 0
    mart_total = feed.mart_by_country(spark, tables).groupBy().sum("title_count").first()[0]
    assert mart_total == feed.staging_titles(spark, tables).count()


def test_approximations(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = feed.distinct_countries(spark, tables).first()[0]
    approx = feed.approx_distinct_countries(spark, tables).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    top = {r.country: r.n for r in feed.top_countries(spark, tables).collect()}
    est = {r.country: r.n_estimate for r in feed.approx_top_countries(spark, tables).collect()}
    tenth = min(top.values())
    for country, n in est.items():
        assert n >= 0.99 * tenth
    for country, n in top.items():
        if n > 1.01 * tenth:
            assert abs(est[country] - n) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_summary_report_agrees_with_its_parts(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    r = feed.summary_report(spark, tables).first()
    assert r.nb_titres == feed.count_titles(spark, tables).first()[0]
    assert r.nb_pays_uniques == feed.distinct_countries(spark, tables).first()[0]
    by_type = feed.count_by_type(spark, tables).collect()
    assert list(r.repartition_par_type.items()) == [("nan" if t is None else t, n) for t, n in by_type] or \
        r.repartition_par_type == {("nan" if t is None else t): n for t, n in by_type}
    assert r.top_10_pays == {row.country: row.n for row in feed.top_countries(spark, tables).collect()}
    assert r.titres_par_annee == {str(y): n for y, n in feed.count_by_year(spark, tables).collect()}
    assert r.taux_date_added_manquante == pytest.approx(feed.missing_date_rate(spark, tables).first()[0])


def test_reports_by_drop_match_daily_reports(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    from marquee.operators.analytics import summary_report
    from marquee.operators.cleaning import clean_titles
    raw = spark.read.parquet(os.path.join(tables, "title_feed.parquet"))
    reports = {r.drop_date: r for r in feed.reports_by_drop(spark, tables).collect()}
    days = sorted(reports)
    assert len(days) == raw.select("drop_date").distinct().count()
    for day in days[:: max(1, len(days) // 6)]:
        one = summary_report(clean_titles(raw.where(raw.drop_date == day))).first()
        assert tuple(one) == tuple(reports[day])[1:]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_export_records_match_python_csv(spark, data_root, scale):
    """csv_scan against a plain re-parse of every record with Python's csv module."""
    import csv as pycsv

    import pyarrow.parquet as pq

    from marquee.schema import EXPORT_COLUMNS, NULL_TOKENS

    tables = os.path.join(data_root, scale)
    records = pq.read_table(os.path.join(tables, "feed_records.parquet")).to_pylist()
    files = {}
    for r in records:
        files.setdefault(r["file_name"], {})[r["record_no"]] = r["text"]
    expected, failed = Counter(), set()
    for name, recs in files.items():
        header = next(pycsv.reader([recs[0]])) if 0 in recs else None
        if header is None or not any(h != "" for h in header):
            failed.add(name)
            continue
        rows = []
        for no in sorted(k for k in recs if k > 0):
            text = recs[no]
            if text.strip(" \t") == "":
                continue
            fields = next(pycsv.reader([text]))
            if len(fields) > len(header):
                failed.add(name)
                break
            fields += [None] * (len(header) - len(fields))
            value = {h: (None if f in NULL_TOKENS else f) for h, f in zip(header, fields) if h != ""}
            rows.append((name, no, *[value.get(c) for c in EXPORT_COLUMNS]))
        else:
            expected.update(rows)
    got = Counter(tuple(r) for r in exports.csv_scan(spark, tables).collect())
    assert got == expected
    assert {r.file_name for r in exports.failed_export_files(spark, tables).collect()} == failed


def final_plan(df):
    """The executed plan after the action, without adaptive execution's initial plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_keep_first_limits_each_key_before_the_shuffle(spark, data_root):
    plan = final_plan(feed.dedup_keep_first(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan[plan.rindex("WindowGroupLimit"):]
    assert "Join" not in plan


def test_count_by_country_filters_in_the_scan(spark, data_root):
    plan = stored.count_where_country(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().toString()
    assert "EqualTo(country,Japan)" in plan


def test_summary_report_cleans_the_feed_once(spark, data_root):
    report = feed.summary_report(spark, os.path.join(data_root, "sf0.001"))
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString()
    wide_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "country" in line]
    assert len(wide_scans) == 2  # one in the final plan, one in the initial plan printed below it
