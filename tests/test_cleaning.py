import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.cleaning import clean_titles, keep_first, missing_columns, parse_dates

# Invented catalogue rows, made up for the tests.
CATALOGUE_ROWS = [
    (1, "Inception", "Movie", "USA", "2010", "January 1, 2021"),
    (2, "Interstellar", "Movie", "USA", "2014", "February 5, 2021"),
    (3, "Tenet", "Movie", None, "2020", "March 10, 2021"),
]


def test_rows_kept_and_country_filled(feed):
    out = clean_titles(feed(CATALOGUE_ROWS)).orderBy("row_id").collect()
    assert len(out) == 3
    assert [r.country for r in out] == ["USA", "USA", "Unknown"]


def test_types_after_cleaning(feed):
    out = clean_titles(feed(CATALOGUE_ROWS))
    assert isinstance(out.schema["date_added"].dataType, T.TimestampNTZType)
    assert isinstance(out.schema["release_year"].dataType, T.LongType)
    assert out.where("row_id = 1").first().date_added == dt.datetime(2021, 1, 1)


def test_null_title_dropped(feed):
    rows = [CATALOGUE_ROWS[0], (2, None, "Movie", "USA", "2014", "February 5, 2021"), CATALOGUE_ROWS[2]]
    assert clean_titles(feed(rows)).count() == 2


def test_duplicate_key_dropped_first_kept(feed):
    rows = [CATALOGUE_ROWS[0], (2, "Inception", "TV Show", "France", "2011", "January 1, 2021"), CATALOGUE_ROWS[2]]
    out = clean_titles(feed(rows)).orderBy("row_id").collect()
    assert [r.row_id for r in out] == [1, 3]


def test_missing_columns_raise_sorted(spark):
    df = spark.createDataFrame([("Inception", "Movie")], "title string, type string")
    with pytest.raises(ValueError, match=r"\['country', 'date_added', 'release_year'\]"):
        clean_titles(df)
    assert missing_columns(["Title", "type"]) == ["country", "date_added", "release_year", "title"]


def test_null_tokens_make_titles_missing(feed):
    rows = [(1, "None", "Movie", "NA", "2010", "January 1, 2021"), (2, "NA", "Movie", "", "2010", "n/a"),
            (3, " ", "Movie", "", "2010", "")]
    out = clean_titles(feed(rows)).collect()
    assert [(r.row_id, r.title, r.country, r.date_added) for r in out] == [(3, " ", "Unknown", None)]


def test_date_format_from_first_value(feed):
    rows = [
        (1, "a", "Movie", "X", "2010", "January 5, 2021"),
        (2, "b", "Movie", "X", "2010", " March 1, 2020"),
        (3, "c", "Movie", "X", "2010", "2019-04-01"),
        (4, "d", "Movie", "X", "2010", "February 30, 2019"),
        (5, "e", "Movie", "X", "2010", "january 7, 2021"),
    ]
    out = {r.row_id: r.date_added for r in clean_titles(feed(rows)).collect()}
    assert out == {1: dt.datetime(2021, 1, 5), 2: None, 3: None, 4: None, 5: None}


def test_no_format_fits_first_value_parses_each_by_any(feed):
    rows = [
        (1, "a", "Movie", "X", "2010", " January 5, 2021"),
        (2, "b", "Movie", "X", "2010", "2019-04-01"),
        (3, "c", "Movie", "X", "2010", "Jan 7, 2021"),
        (4, "d", "Movie", "X", "2010", "4/2/2020"),
    ]
    out = {r.row_id: r.date_added for r in clean_titles(feed(rows)).collect()}
    assert out == {1: None, 2: dt.datetime(2019, 4, 1), 3: dt.datetime(2021, 1, 7), 4: dt.datetime(2020, 4, 2)}


def test_years(feed):
    values = ["2019", "2019.0", "2019.5", "2019d", "n.d.", " 2021 ", "+1999", "99999999999999999999"]
    rows = [(i, f"t{i}", "Movie", "X", v, None) for i, v in enumerate(values)]
    out = {r.row_id: r.release_year for r in clean_titles(feed(rows)).collect()}
    assert [out[i] for i in range(len(values))] == [2019, 2019, None, None, None, 2021, 1999, None]


def test_keep_first_does_not_depend_on_partitioning(feed):
    rows = [(i, "same", "Movie", f"C{i % 7}", "2000", "January 1, 2021") for i in range(200, 0, -1)]
    rows += [(1000 + i, f"t{i}", "Movie", "X", "2000", None) for i in range(50)]
    df = feed(rows)
    expected = sorted(r.row_id for r in clean_titles(df).collect())
    for n in (1, 3, 17):
        shuffled = df.repartition(n, F.rand(seed=n))
        assert sorted(r.row_id for r in clean_titles(shuffled).collect()) == expected
    assert 1 in expected and 2 not in expected


def test_null_and_unparseable_dates_collapse(feed):
    rows = [(1, "x", "Movie", "A", "2000", "January 1, 2021"), (2, "y", "Movie", "A", "2000", None),
            (3, "y", "Movie", "B", "2000", "not a date")]
    out = sorted(r.row_id for r in clean_titles(feed(rows)).collect())
    assert out == [1, 2]


def test_hot_key_keeps_one_row(feed):
    rows = [(i, "hot", "Movie", "US", "2000", None) for i in range(5000, 0, -1)]
    out = clean_titles(feed(rows).repartition(8)).collect()
    assert [r.row_id for r in out] == [1]


def test_cleaning_is_idempotent(feed):
    once = clean_titles(feed(CATALOGUE_ROWS + [(4, "Tenet", "Movie", "UK", "2020", "March 10, 2021")]))
    twice = clean_titles(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_keep_first_multi_column_order(spark):
    df = spark.createDataFrame(
        [("f2", 1, "a"), ("f1", 9, "a"), ("f1", 3, "a"), ("f1", 1, None), ("f3", 1, None)],
        "file_name string, record_no bigint, k string",
    )
    out = sorted((r.file_name, r.record_no) for r in keep_first(df, ["k"], ["file_name", "record_no"]).collect())
    assert out == [("f1", 1), ("f1", 3)]


def test_parse_dates_per_group(spark):
    df = spark.createDataFrame(
        [(1, "d1", "2020-01-02"), (2, "d1", "January 3, 2020"), (3, "d2", "January 4, 2020"), (4, "d2", "2020-01-05")],
        "row_id bigint, day string, date_added string",
    )
    out = {r.row_id: r.date_added for r in parse_dates(df, group_by=["day"]).collect()}
    assert out == {1: dt.datetime(2020, 1, 2), 2: None, 3: dt.datetime(2020, 1, 4), 4: None}
