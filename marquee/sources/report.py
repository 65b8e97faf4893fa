"""The summary report as an indented UTF-8 JSON object."""

from __future__ import annotations

import json
from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.analytics import REPORT_FIELDS
from marquee.sources.files import write_file

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("nb_titres", T.LongType()),
        T.StructField("nb_pays_uniques", T.LongType()),
        T.StructField("repartition_par_type", T.MapType(T.StringType(), T.LongType())),
        T.StructField("top_10_pays", T.MapType(T.StringType(), T.LongType())),
        T.StructField("titres_par_annee", T.MapType(T.StringType(), T.LongType())),
        T.StructField("taux_date_added_manquante", T.DoubleType()),
    ]
)


def report_json_column() -> F.Column:
    """Compact JSON of the report fields, computed in Spark so map order is kept."""
    return F.to_json(F.struct(*REPORT_FIELDS), {"ignoreNullFields": "false"})


def indent_report(compact: str) -> str:
    """Re-indent a compact report by two spaces, keeping field and entry order."""
    parsed = json.loads(compact, object_pairs_hook=OrderedDict)
    ordered = OrderedDict((name, parsed.get(name)) for name in REPORT_FIELDS)
    return json.dumps(ordered, indent=2, ensure_ascii=False)


def write_report_json(report: DataFrame, path: str) -> str:
    """Write the one-row report as a JSON file at ``path``, replacing an older one.

    The path is resolved as Spark's readers resolve it, so it can be read
    back from any machine.  Only the single, bounded report row comes to
    the driver.
    """
    rows = report.select(report_json_column().alias("j")).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"a report has exactly one row, got {len(rows)}")
    text = indent_report(rows[0]["j"])
    write_file(report.sparkSession, path, text + "\n")
    return text


def write_reports_json(reports: DataFrame, path: str, key: str) -> None:
    """Write one JSON report per ``key`` value, in ``path/key=value/`` folders.

    Runs as one distributed write; each group's report is one record of
    its own folder.  Only the groups being written are replaced.
    """
    body = F.to_json(F.struct(*REPORT_FIELDS), {"ignoreNullFields": "false", "pretty": "true"})
    (
        reports.select(F.col(key), body.alias("value"))
        .hint("rebalance", key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .text(path)
    )


def read_reports_json(spark: SparkSession, path: str, key: str, key_type: str) -> DataFrame:
    """Parse the files of :func:`write_reports_json`: one row per file with ``key`` and the report's fields."""
    files = spark.read.schema(f"value string, `{key}` {key_type}").text(path, wholetext=True)
    return files.select(key, F.from_json("value", REPORT_SCHEMA).alias("r")).select(key, "r.*")


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Parse a written report back into a one-row typed DataFrame."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.from_json("value", REPORT_SCHEMA).alias("r")).select("r.*")
