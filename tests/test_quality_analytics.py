import datetime as dt
import json

import pytest

from marquee.operators import analytics, quality
from marquee.plans import models
from marquee.sources.report import REPORT_SCHEMA, indent_report, report_json_column

CLEANED_SCHEMA = "row_id bigint, title string, type string, country string, release_year bigint, date_added timestamp_ntz"

# Invented cleaned rows, made up for the tests.
REPORT_ROWS = [
    (1, "Inception", "Movie", "USA", 2010, dt.datetime(2021, 1, 1)),
    (2, "Interstellar", "Movie", "USA", 2014, dt.datetime(2021, 2, 5)),
    (3, "Stranger Things", "TV Show", "USA", 2016, None),
]


@pytest.fixture()
def cleaned(spark):
    return lambda rows: spark.createDataFrame(rows, CLEANED_SCHEMA)


def test_report_counts(cleaned):
    r = analytics.summary_report(cleaned(REPORT_ROWS)).first()
    assert r.nb_titres == 3 and r.nb_pays_uniques == 1
    assert r.repartition_par_type == {"Movie": 2, "TV Show": 1}
    assert r.titres_par_annee == {"2010": 1, "2014": 1, "2016": 1}
    assert r.taux_date_added_manquante == pytest.approx(1 / 3)


def test_report_order_null_type_and_ties(cleaned):
    rows = [(i, f"t{i}", None if i < 3 else "Movie" if i < 8 else "Short", f"C{i % 12:02d}", 2000 + i % 2, None)
            for i in range(24)]
    report = analytics.summary_report(cleaned(rows))
    parsed = json.loads(indent_report(report.select(report_json_column()).first()[0]))
    assert list(parsed) == list(analytics.REPORT_FIELDS)
    assert list(parsed["repartition_par_type"].items()) == [("Short", 16), ("Movie", 5), ("nan", 3)]
    assert list(parsed["top_10_pays"]) == [f"C{i:02d}" for i in range(10)]
    assert list(parsed["titres_par_annee"]) == ["2000", "2001"]


def test_report_of_empty_table(spark):
    empty = spark.createDataFrame([], CLEANED_SCHEMA)
    r = analytics.summary_report(empty).first()
    assert (r.nb_titres, r.nb_pays_uniques, r.repartition_par_type, r.top_10_pays, r.titres_par_annee,
            r.taux_date_added_manquante) == (0, 0, {}, {}, {}, None)
    text = indent_report(analytics.summary_report(empty).select(report_json_column()).first()[0])
    assert '"taux_date_added_manquante": null' in text


def test_top_values_tie_at_rank_ten(cleaned):
    rows = [(i, f"t{i}", "Movie", f"K{i % 11:02d}", 2000, None) for i in range(11)]
    top = analytics.top_values(cleaned(rows), "country", k=10).collect()
    assert [r.country for r in top] == [f"K{i:02d}" for i in range(10)] and top[0].rank == 1


def test_bar_widths(cleaned):
    rows = [(i, f"t{i}", "Movie", "A" if i < 3 else "B", 2000, None) for i in range(5)]
    top = analytics.top_values(cleaned(rows), "country", k=10, rank_col=None)
    assert sorted(tuple(r) for r in analytics.bar_widths(top).select("country", "width").collect()) == [("A", 300), ("B", 200)]


def test_validation_reports_outer_years_and_keeps_rows(cleaned):
    rows = [(i, f"t{i}", "Movie", "X", y, None) for i, y in enumerate([1899, 1900, 2030, 2031, None])]
    rows.append((9, "t9", " Movie ", "X", 2000, None))
    df = cleaned(rows)
    failures = sorted(tuple(r) for r in quality.validate_schema(df).collect())
    assert failures == [(0, "release_year", "in_range", "1899"), (3, "release_year", "in_range", "2031"),
                        (9, "type", "accepted_values", " Movie ")]
    counts = sorted(tuple(r) for r in quality.failure_counts(df).collect())
    assert counts == [("release_year", "in_range", 2), ("type", "accepted_values", 1)]
    validation = quality.Validation()
    assert validation.observe(df).count() == 6
    assert validation.log() == {"release_year/in_range": 2, "type/accepted_values": 1}


def test_dtype_failures(spark):
    df = spark.createDataFrame([(1, "a", "Movie", "X", "2000", "x")],
                               "row_id bigint, title string, type string, country string, release_year string, date_added string")
    rows = sorted((r.column_name, r.check, r.failure_case) for r in quality.validate_schema(df).where("row_id is null").collect())
    assert rows == [("date_added", "dtype", "string"), ("release_year", "dtype", "string")]


def test_check_unique_and_not_null(cleaned):
    df = cleaned([(1, "a", "Movie", "X", None, None), (2, "a", "Movie", "Y", 2000, None), (3, "b", "Movie", "Z", 2000, None)])
    assert [tuple(r) for r in quality.check_unique(df, "title").collect()] == [("a", 2)]
    assert [tuple(r) for r in quality.check_not_null(df, ["title", "release_year"]).collect()] == [(1, "release_year")]


def test_staging_and_mart(spark):
    seed = spark.createDataFrame(
        [("s1", " Japan ", " Movie", "A", 2001, None, "g", "d"), ("s2", "  ", "TV Show", "B", None, None, "g", "d"),
         ("s3", None, "Other", "C", 1999, None, "g", "d"), ("s4", "", None, "D", 2005, None, "g", "d"),
         ("s5", "Japan", "Movie", None, 2003, None, "g", "d")],
        "show_id string, country string, type string, title string, release_year bigint, date_added timestamp_ntz, "
        "listed_in string, description string",
    )
    staging = models.staging_titles(seed)
    assert staging.count() == 4
    mart = [tuple(r) for r in models.mart_by_country(staging).collect()]
    assert mart == [("Unknown", 3, 0, 1, 1999, 2005), ("Japan", 1, 1, 0, 2001, 2001)]
    tests = {(r.model, r.column_name, r.test): r.failures
             for r in quality.model_test_results(spark, seed, staging, models.mart_by_country(staging)).collect()}
    assert tests[("seed", "type", "accepted_values")] == 2
    assert tests[("seed", "title", "not_null")] == 1
    assert tests[("staging", "release_year", "not_null")] == 1
    assert tests[("mart", "country", "unique")] == 0


def test_staging_rejects_years_beyond_int(spark):
    seed = spark.createDataFrame([("s1", "t", "Movie", "X", 2**40, None, "g", "d")],
                                 "show_id string, title string, type string, country string, release_year bigint, "
                                 "date_added timestamp_ntz, listed_in string, description string")
    with pytest.raises(Exception, match="32-bit"):
        models.staging_titles(seed).collect()


def test_report_schema_matches(cleaned):
    report = analytics.summary_report(cleaned(REPORT_ROWS))
    assert [f.name for f in report.schema.fields] == [f.name for f in REPORT_SCHEMA.fields]


def test_model_tests_count_each_kind_of_failure(spark):
    seed = spark.createDataFrame(
        [("s1", " Japan ", " Movie", "A", 2001, None, "g", "d"), ("s2", "  ", "TV Show", "B", None, None, "g", "d"),
         ("s3", None, "Other", None, 1999, None, "g", "d"), ("s4", "", None, "D", 2005, None, "g", "d"),
         ("s5", "Japan", "Other", None, 2003, None, "g", "d"), ("s6", "Japan", "Short", "F", None, None, "g", "d")],
        "show_id string, country string, type string, title string, release_year bigint, date_added timestamp_ntz, "
        "listed_in string, description string",
    )
    staging = models.staging_titles(seed)
    mart = models.mart_by_country(staging)

    def failures(mart):
        return {(r.model, r.column_name, r.test): r.failures for r in quality.model_test_results(spark, seed, staging, mart).collect()}

    expected = {("seed", "title", "not_null"): 2, ("seed", "type", "accepted_values"): 3, ("staging", "title", "not_null"): 0,
                ("staging", "release_year", "not_null"): 2, ("mart", "country", "not_null"): 0, ("mart", "country", "unique"): 0}
    assert failures(mart) == expected
    assert failures(mart.union(mart)) == expected | {("mart", "country", "unique"): mart.count()}


def test_type_map_with_literal_nan_keeps_last(cleaned):
    rows = [(i, f"t{i}", None if i < 3 else "nan" if i < 4 else "Movie", "X", 2000, None) for i in range(6)]
    r = analytics.summary_report(cleaned(rows)).first()
    assert r.repartition_par_type == {"nan": 1, "Movie": 2}
