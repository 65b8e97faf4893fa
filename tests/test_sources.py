import glob
import os

import pytest
from pyspark.sql import functions as F

from marquee.sources import csv, store
from marquee.sources.report import read_report_json, write_report_json
from marquee.operators.analytics import summary_report


def test_csv_round_trip_keeps_values(spark, scratch):
    rows = [(1, 'a, "quoted"\nline', "  padded ", ""), (2, None, " nbsp", "é,ü")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    path = os.path.join(scratch, "out")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, schema=df.schema, null_tokens=())
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_quotes_what_needs_it_and_heads_every_file(spark, scratch):
    rows = [(1, " pad ", None, "x"), (2, "", "plain text", "y"), (3, 'a "b"', "tab\t", "y"), (4, "\u00a0nbsp", "a,b", "x")]
    df = spark.createDataFrame(rows, "id bigint, `a,b` string, c string, day string").repartition(2)
    want = ['1," pad ",', '2,"",plain text', '3,"a ""b""","tab\t"', '4,"\u00a0nbsp","a,b"']
    files = lambda path: [open(f, newline="").read().splitlines() for f in glob.glob(f"{path}/**/part-*", recursive=True)]
    csv.write_csv(df.drop("day"), f"{scratch}/all")
    csv.write_csv(df, f"{scratch}/days", partition_by="day")
    for folder in ("all", "days"):
        found = files(f"{scratch}/{folder}")
        assert all(f[0] == 'id,"a,b"'.replace('"a,b"', '"a,b",c') for f in found)
        assert sorted(line for f in found for line in f[1:]) == want
    csv.write_csv(df.limit(0).drop("day"), f"{scratch}/all")
    assert files(f"{scratch}/all").count(['id,"a,b",c']) >= 1
    assert csv.read_csv(spark, f"{scratch}/all").columns == ["id", "a,b", "c"]


def test_read_csv_tokens_and_errors(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as f:
        f.write('title,type\nInception,Movie\nNone,NA\n"",x\n')
    rows = csv.read_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("Inception", "Movie"), (None, None), (None, "x")]
    with pytest.raises(FileNotFoundError):
        csv.read_csv(spark, os.path.join(scratch, "missing.csv"))
    empty = os.path.join(scratch, "empty.csv")
    open(empty, "w").close()
    with pytest.raises(RuntimeError):
        csv.read_csv(spark, empty)


def test_read_csv_binary_junk(spark, scratch):
    path = os.path.join(scratch, "junk.csv")
    with open(path, "wb") as f:
        f.write(b"\x00\x01\x02")
    try:
        csv.read_csv(spark, path).collect()
    except RuntimeError:
        pass


def records(spark, files):
    rows = [(name, i, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, record_no bigint, text string")


def test_scan_records(spark):
    files = {
        "ok.csv": ["a,b,c,", '1,"x, ""y""\nz",NA,', "", "2", "3,,"],
        "long.csv": ["a,b,c", "1,2,3", "1,2,3,4"],
        "empty.csv": [""],
    }
    headless = [("headless.csv", 3, "1,2,3")]
    recs = records(spark, files).unionByName(spark.createDataFrame(headless, "file_name string, record_no bigint, text string"))
    result = csv.scan_records(recs, ["a", "b", "c", "d"])
    rows = sorted(tuple(r) for r in result.rows.collect())
    assert rows == [("ok.csv", 1, "1", 'x, "y"\nz', None, None), ("ok.csv", 3, "2", None, None, None),
                    ("ok.csv", 4, "3", None, None, None)]
    failed = sorted(r.file_name for r in result.failures.collect())
    assert failed == ["empty.csv", "headless.csv", "long.csv"]


def test_infer_types(spark):
    df = spark.createDataFrame([("1", "1.5", "True", None, "x"), ("-2", "3", "False", None, "1")],
                               "a string, b string, c string, d string, e string")
    out = dict(tuple(r) for r in csv.infer_types(df).collect())
    assert out == {"a": "bigint", "b": "double", "c": "boolean", "d": "double", "e": "string"}


def test_write_modes(spark, scratch):
    path = os.path.join(scratch, "table")
    df = spark.createDataFrame([("s1", "t")], "show_id string, title string")
    store.write_table(df, path, "append")
    store.write_table(df, path, "append")
    assert store.read_table(spark, path).count() == 2
    with pytest.raises(ValueError):
        store.write_table(df, path, "fail")
    with pytest.raises(ValueError):
        store.write_table(df, path, "upsert")
    with pytest.raises(ValueError):
        store.write_table(store.read_table(spark, path), path, "replace")
    assert store.read_table(spark, path).count() == 2
    store.write_table(df, path, "replace")
    assert store.read_table(spark, path).count() == 1
    with pytest.raises(ValueError):
        store.write_table(df.withColumn("extra", F.lit(1)), path, "append")
    store.write_table(df.select("title"), path, "append")
    assert [r.show_id for r in store.read_table(spark, path).collect()].count(None) == 1
    store.write_table(df, os.path.join(scratch, "new"), "fail")
    assert store.query_table(spark, path, "SELECT count(*) AS n FROM titles").first().n == 2


def test_report_json_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "A", "Movie", "X", 2000, None)],
                               "row_id bigint, title string, type string, country string, release_year bigint, "
                               "date_added timestamp_ntz")
    path = os.path.join(scratch, "sub", "report.json")
    text = write_report_json(summary_report(df), path)
    assert text.splitlines()[1].startswith('  "nb_titres"')
    back = read_report_json(spark, path).first()
    assert back.nb_titres == 1 and back.top_10_pays == {"X": 1} and back.taux_date_added_manquante == 1.0


def test_read_csv_infers_types_and_rejects_long_rows(spark, scratch):
    path = os.path.join(scratch, "typed.csv")
    with open(path, "w") as f:
        f.write('title,release_year,score,flag,note\n"A, the",2019,0.5,True,NA\nB,2020,1,False,\n')
    df = csv.read_csv(spark, path, infer=True)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("title", "string"), ("release_year", "bigint"), ("score", "double"), ("flag", "boolean"), ("note", "double")]
    assert sorted(tuple(r) for r in df.collect()) == [("A, the", 2019, 0.5, True, None), ("B", 2020, 1.0, False, None)]
    long_path = os.path.join(scratch, "long.csv")
    with open(long_path, "w") as f:
        f.write("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception, match="more fields"):
        csv.read_csv(spark, long_path).collect()
    short_path = os.path.join(scratch, "short.csv")
    with open(short_path, "w") as f:
        f.write("a,b,c\n1,2\n")
    assert [tuple(r) for r in csv.read_csv(spark, short_path).collect()] == [("1", "2", None)]
