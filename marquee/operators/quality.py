"""Data-quality checks over catalogue tables.

Row checks return the failing rows; ``validate_schema`` runs them all in one
projection over the data and lists every failure, and ``Validation``
collects the failure counts as observed metrics of the action that computes
the cleaned rows, so checking costs no extra pass.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schema import ACCEPTED_TYPES, EXPECTED_TYPES, YEAR_RANGE

logger = logging.getLogger(__name__)

FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("failure_case", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ValueCheck:
    """One value rule: ``column`` fails ``check`` where ``fails`` is true."""

    column: str
    check: str
    fails: Column
    failure_case: Column


def not_null_check(column: str) -> ValueCheck:
    return ValueCheck(column, "not_null", F.col(column).isNull(), F.lit(None).cast("string"))


def accepted_values_check(column: str, values: Sequence[str] = ACCEPTED_TYPES) -> ValueCheck:
    """Fails non-null values other than exactly ``values``; nulls pass."""
    c = F.col(column)
    return ValueCheck(column, "accepted_values", c.isNotNull() & ~c.isin(list(values)), c.cast("string"))


def in_range_check(column: str, low: int = YEAR_RANGE[0], high: int = YEAR_RANGE[1]) -> ValueCheck:
    """Fails non-null values below ``low`` or above ``high``; bounds and nulls pass."""
    c = F.col(column)
    return ValueCheck(column, "in_range", c.isNotNull() & ~c.between(low, high), c.cast("string"))


def catalogue_checks() -> list[ValueCheck]:
    """The value rules of a cleaned catalogue table."""
    return [
        not_null_check("title"),
        not_null_check("country"),
        accepted_values_check("type"),
        in_range_check("release_year"),
    ]


def _type_name(data_type: T.DataType) -> str:
    return data_type.simpleString().lower()


def type_mismatches(
    schema: T.StructType, expected: Mapping[str, Sequence[str]] = EXPECTED_TYPES
) -> list[tuple[str, str, str]]:
    """(column, expected type, actual type) for each present column of the wrong type.

    Absent columns are not reported here; extra columns are ignored.
    """
    out = []
    for name, allowed in expected.items():
        if name in schema.fieldNames():
            actual = _type_name(schema[name].dataType)
            if actual not in allowed:
                out.append((name, allowed[0], actual))
    return out


def check_types(spark: SparkSession, tables: Mapping[str, DataFrame],
                expected: Mapping[str, Sequence[str]] = EXPECTED_TYPES) -> DataFrame:
    """One row per table and checked column whose declared type differs.

    Reads schemas only, never values.
    """
    rows = [
        (table, column, want, actual)
        for table, df in tables.items()
        for column, want, actual in type_mismatches(df.schema, expected)
    ]
    schema = "table_name string, column_name string, expected_type string, actual_type string"
    return spark.createDataFrame(rows, schema)


def check_not_null(df: DataFrame, columns: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """(id, column_name) for each row and column whose value is null."""
    checks = [not_null_check(c) for c in columns]
    return failure_rows(df, checks, id_col).select(id_col, "column_name")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str] = ACCEPTED_TYPES,
                          id_col: str = "row_id") -> DataFrame:
    """Rows whose ``column`` is non-null and not exactly one of ``values``."""
    return df.where(accepted_values_check(column, values).fails).select(id_col, column)


def check_range(df: DataFrame, column: str, low: int = YEAR_RANGE[0], high: int = YEAR_RANGE[1],
                id_col: str = "row_id") -> DataFrame:
    """Rows whose ``column`` is non-null and outside ``[low, high]``."""
    return df.where(in_range_check(column, low, high).fails).select(id_col, column)


def check_unique(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Non-null values of ``column`` that occur in more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count_col))
        .where(F.col(count_col) > 1)
    )


def failure_rows(df: DataFrame, checks: Sequence[ValueCheck], id_col: str = "row_id") -> DataFrame:
    """One row per row and failed check, from a single projection over ``df``."""
    cases = F.array(
        *[
            F.when(
                chk.fails,
                F.struct(
                    F.lit(chk.column).alias("column_name"),
                    F.lit(chk.check).alias("check"),
                    chk.failure_case.alias("failure_case"),
                ),
            )
            for chk in checks
        ]
    )
    return (
        df.select(F.col(id_col).cast("bigint").alias(id_col), F.explode(F.array_compact(cases)).alias("f"))
        .select(id_col, "f.column_name", "f.check", "f.failure_case")
    )


def validate_schema(df: DataFrame, checks: Sequence[ValueCheck] | None = None,
                    expected: Mapping[str, Sequence[str]] = EXPECTED_TYPES,
                    id_col: str = "row_id") -> DataFrame:
    """Every failure of the value checks plus column type failures.

    Type failures have a null id, check ``dtype`` and the actual type as the
    failure case.  The data itself is not changed.
    """
    checks = catalogue_checks() if checks is None else list(checks)
    values = failure_rows(df, checks, id_col)
    if id_col != "row_id":
        values = values.withColumnRenamed(id_col, "row_id")
    dtype_rows = [(None, c, "dtype", actual) for c, _, actual in type_mismatches(df.schema, expected)]
    if dtype_rows:
        spark = df.sparkSession
        values = values.unionByName(spark.createDataFrame(dtype_rows, FAILURE_SCHEMA))
    return values


def failure_counts(df: DataFrame, checks: Sequence[ValueCheck] | None = None,
                   expected: Mapping[str, Sequence[str]] = EXPECTED_TYPES) -> DataFrame:
    """(column_name, check, failures) for every check that fails at least once.

    One global aggregate with a counter per check, partially aggregated in
    every task, instead of grouping the failure rows.
    """
    checks = catalogue_checks() if checks is None else list(checks)
    counts = df.agg(*[F.count_if(chk.fails).alias(f"c{i}") for i, chk in enumerate(checks)])
    entries = F.array(
        *[
            F.struct(F.lit(chk.column).alias("column_name"), F.lit(chk.check).alias("check"),
                     F.col(f"c{i}").alias("failures"))
            for i, chk in enumerate(checks)
        ]
    )
    out = counts.select(F.explode(entries).alias("e")).select("e.*").where(F.col("failures") > 0)
    dtype_rows = [(c, "dtype", 1) for c, _, _ in type_mismatches(df.schema, expected)]
    if dtype_rows:
        schema = "column_name string, check string, failures bigint"
        out = out.unionByName(df.sparkSession.createDataFrame(dtype_rows, schema))
    return out


class Validation:
    """Counts failed checks while an action computes the rows, and logs them after it.

    ``observe`` attaches the counts to a DataFrame; after a complete action on it, such as a write, ``log`` reads them.
    Nothing runs or waits for a DataFrame that is never computed.
    """

    def __init__(self, checks: Sequence[ValueCheck] | None = None):
        self._checks = catalogue_checks() if checks is None else list(checks)
        self._observation = Observation(f"validation_{uuid.uuid4().hex}")
        self._types: list[tuple[str, str, str]] = []

    def observe(self, df: DataFrame, row_key: Column | None = None) -> DataFrame:
        """``df`` with the counts attached; its rows pass through unchanged.

        Each check also keeps one example: the failing value with the lowest ``row_key`` (default ``row_id``).
        """
        key = F.col("row_id") if row_key is None else row_key
        self._types = type_mismatches(df.schema)
        metrics = []
        for i, chk in enumerate(self._checks):
            metrics.append(F.count_if(chk.fails).alias(f"failures_{i}"))
            metrics.append(F.min_by(F.struct(key.alias("row"), chk.failure_case.alias("value")), F.when(chk.fails, key)).alias(f"sample_{i}"))
        return df.observe(self._observation, *metrics)

    def log(self, log: logging.Logger | None = None) -> dict[str, int]:
        """Log the failures as a warning and return their number per ``column/check``."""
        log, values = log or logger, self._observation.get
        found = {f"{chk.column}/{chk.check}": (values.get(f"failures_{i}") or 0, values.get(f"sample_{i}")) for i, chk in enumerate(self._checks)}
        lines = [f"{name}: {n} failures, e.g. {sample}" for name, (n, sample) in found.items() if n]
        lines += [f"{c}/dtype: expected {want}, got {got}" for c, want, got in self._types]
        if lines:
            log.warning("schema validation failures:\n%s", "\n".join(lines))
        else:
            log.info("schema validation passed")
        return {name: n for name, (n, _) in found.items() if n} | {f"{c}/dtype": 1 for c, _, _ in self._types}


def model_test_results(
    spark: SparkSession,
    seed: DataFrame,
    staging: DataFrame,
    mart: DataFrame,
    accepted: Sequence[str] = ACCEPTED_TYPES,
) -> DataFrame:
    """Results of the six declared model tests as (model, column_name, test, failures, passed).

    Seed: title not_null, type accepted_values (distinct failing values).
    Staging: title and release_year not_null.  Mart: country not_null and
    unique (values occurring more than once).  One aggregate per relation.
    """
    t = F.col("type")
    seed_counts = seed.agg(
        F.count_if(F.col("title").isNull()).alias("title_null"),
        F.count_distinct(F.when(t.isNotNull() & ~t.isin(list(accepted)), t)).alias("type_bad"),
    )
    staging_counts = staging.agg(
        F.count_if(F.col("title").isNull()).alias("title_null"),
        F.count_if(F.col("release_year").isNull()).alias("year_null"),
    )
    per_country = mart.groupBy("country").agg(F.count("*").alias("n"))
    mart_counts = per_country.agg(
        F.coalesce(F.sum(F.when(F.col("country").isNull(), F.col("n"))), F.lit(0)).alias("country_null"),
        F.count_if(F.col("country").isNotNull() & (F.col("n") > 1)).alias("country_dup"),
    )

    def rows(counts: DataFrame, model: str, tests: Iterable[tuple[str, str, str]]) -> DataFrame:
        entries = F.array(
            *[
                F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                         F.lit(test).alias("test"), F.col(field).cast("bigint").alias("failures"))
                for column, test, field in tests
            ]
        )
        return counts.select(F.explode(entries).alias("r")).select("r.*")

    out = (
        rows(seed_counts, "seed", [("title", "not_null", "title_null"), ("type", "accepted_values", "type_bad")])
        .unionByName(rows(staging_counts, "staging", [("title", "not_null", "title_null"),
                                                       ("release_year", "not_null", "year_null")]))
        .unionByName(rows(mart_counts, "mart", [("country", "not_null", "country_null"),
                                                 ("country", "unique", "country_dup")]))
    )
    return out.withColumn("passed", F.col("failures") == 0)


class ModelTestFailure(RuntimeError):
    """Raised after the models are built when a declared model test fails."""


def raise_on_failed_tests(results: DataFrame) -> None:
    """Raise :class:`ModelTestFailure` listing failed tests (collects six rows)."""
    failed = [r for r in results.collect() if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']}:{r['test']}={r['failures']}" for r in failed)
        raise ModelTestFailure(f"model tests failed: {names}")
