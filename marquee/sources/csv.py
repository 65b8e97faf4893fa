"""CSV reading and writing.

Two ways in:

* :func:`read_csv` reads CSV files with Spark's reader, with quoting,
  quoted line breaks and the catalogue's null tokens;
* :func:`scan_records` parses CSV *records* that are already rows of a
  table (one row per record, as delivered files are landed record by record).
  Fields are split with a JVM regular expression, each record is matched to
  its file's header with a join on the file name, and files with a record
  longer than their header, or without a header, fail as a whole.

:func:`write_csv` writes a folder that :func:`read_csv` reads back to the
same rows, padding, Unicode and line breaks included.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import quote_name
from marquee.functions.nulls import null_if_token, nullify_tokens
from marquee.schema import EXPORT_COLUMNS, NULL_TOKENS

logger = logging.getLogger(__name__)

# One CSV field after a comma: either a quoted field (doubled quotes inside)
# or an unquoted run without commas.  The possessive quantifiers keep the
# matcher linear on long fields.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
# A record made only of spaces and tabs counts as blank and is skipped.
_BLANK = r"^[ \t]*$"

# The layout of timestamps with a zone; six fraction digits keep microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Text that is written in quotes: empty, with a separator, quote or line break, or with white space at an end.
_QUOTED = r'''^\z|[,"\r\n]|^[\s\p{Z}]|[\s\p{Z}]\z'''

# Reading with a null marker that never occurs in text keeps an unquoted
# empty field (null) apart from a quoted one (the empty string).
_CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


class RecordScan(NamedTuple):
    """Rows of the files that parse, and one (file_name, reason) row per failed file."""

    rows: DataFrame
    failures: DataFrame


def split_fields(record: Column) -> Column:
    """The raw fields of one CSV record, quotes still in place."""
    # A comma in front makes every field, an empty first one too, follow a comma.
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)


def parse_record(record: Column) -> Column:
    """Array of the unquoted field values of one CSV record."""
    return F.transform(split_fields(record), _unquote_lambda)


def _unquote_lambda(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def file_status(
    records: DataFrame,
    *,
    file_col: str = "file_name",
    number_col: str = "record_no",
    text_col: str = "text",
    required: Sequence[str] = (),
) -> DataFrame:
    """One row per file: its parsed header and why it fails (null when it parses).

    A file fails when it has no header record, its header has no named
    field or lacks one of ``required``, or a record has more fields than its header.  The widest record
    per file is a partial aggregate, so a very large file is reduced in every
    task before the shuffle.  The result has one small row per file.
    """
    headers = records.where(F.col(number_col) == 0).select(
        F.col(file_col).alias("_file"), parse_record(F.col(text_col)).alias("_header")
    )
    widths = (
        records.where((F.col(number_col) > 0) & ~F.col(text_col).rlike(_BLANK))
        .groupBy(F.col(file_col).alias("_wfile"))
        .agg(F.max(F.size(parse_record(F.col(text_col)))).alias("_widest"))
    )
    named = F.filter(F.col("_header"), lambda h: h != F.lit(""))
    missing = F.array_except(F.array(*map(F.lit, required)).cast("array<string>"), F.col("_header"))
    return headers.join(widths, F.col("_file") == F.col("_wfile"), "full").select(
        F.coalesce("_file", "_wfile").alias("_file"),
        "_header",
        F.when(F.col("_header").isNull(), F.lit("file has no header record"))
        .when(F.size(named) == 0, F.lit("header has no field names"))
        .when(F.size(missing) > 0, F.concat(F.lit("header lacks "), F.array_join(missing, ", ")))
        .when(F.col("_widest") > F.size("_header"),
              F.format_string("a record has %d fields, the header has %d", F.col("_widest"), F.size("_header")))
        .alias("_reason"),
    )


def failed_files(status: DataFrame, file_col: str = "file_name") -> DataFrame:
    """(file_name, reason) for every failing file of a :func:`file_status` table."""
    return status.where(F.col("_reason").isNotNull()).select(
        F.col("_file").alias(file_col), F.col("_reason").alias("reason")
    )


def readable_files(status: DataFrame, file_col: str = "file_name") -> DataFrame:
    """(file_name) for every file of a :func:`file_status` table that parses, files without rows too."""
    return status.where(F.col("_reason").isNull()).select(F.col("_file").alias(file_col))


def rows_of_files(
    records: DataFrame,
    status: DataFrame,
    columns: Sequence[str] = EXPORT_COLUMNS,
    *,
    file_col: str = "file_name",
    number_col: str = "record_no",
    text_col: str = "text",
    null_tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """The data records of the files that parse, matched to their header by name.

    Blank records are skipped; short records are padded with nulls; fields
    equal to a null token become null; nothing is trimmed.  Each record
    meets its file's header in a join on the file name: the header side has
    one row per file, and adaptive execution splits a very large file's
    partition on the record side.
    """
    tokens = list(null_tokens)
    data = records.where((F.col(number_col) > 0) & ~F.col(text_col).rlike(_BLANK)).select(
        F.col(file_col), F.col(number_col), parse_record(F.col(text_col)).alias("_fields")
    )
    good = status.where(F.col("_reason").isNull()).select("_file", "_header")
    joined = data.join(good, F.col(file_col) == F.col("_file"), "inner")

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name))
        value = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        return null_if_token(value, tokens).alias(name)

    return joined.select(F.col(file_col), F.col(number_col), *[field(c) for c in columns])


def scan_records(
    records: DataFrame,
    columns: Sequence[str] = EXPORT_COLUMNS,
    *,
    file_col: str = "file_name",
    number_col: str = "record_no",
    text_col: str = "text",
    null_tokens: Iterable[str] = NULL_TOKENS,
    status: DataFrame | None = None,
) -> RecordScan:
    """Parse CSV records held one per row into typed-as-text rows.

    ``records`` holds, per file, the header at record number 0 and the data
    records after it.  A header name that is blank marks a column that is
    not returned; data fields are matched to header names, so the output
    holds ``file_col``, ``number_col`` and ``columns`` (null where a file's
    header lacks one).  Failing files (see :func:`file_status`) are left
    out and listed in ``failures``.  Pass a computed ``status`` to share one
    per-file table between the rows and the failure report.
    """
    names = {"file_col": file_col, "number_col": number_col, "text_col": text_col}
    status = file_status(records, **names) if status is None else status
    rows = rows_of_files(records, status, columns, null_tokens=null_tokens, **names)
    return RecordScan(rows, failed_files(status, file_col))


def read_records_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of CSV records; a missing path is ``FileNotFoundError``."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolve now so a bad path fails here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"no such table: {path}") from exc
        raise RuntimeError(f"cannot read records table: {path}") from exc


LONG_VALUE = r"^[+-]?[0-9]+\z"
DOUBLE_VALUE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One (column_name, inferred_type) row per text column, as a typed CSV read would infer.

    ``bigint`` when every non-null value is an optional sign and ASCII digits
    within 64-bit range; else ``double`` when every value is a decimal number;
    else ``boolean`` when every value is ``True`` or ``False``; else
    ``string``.  A column without values is ``double``; dates are never
    inferred.  One global aggregate with partial counts.
    """
    columns = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    ]
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~(v.rlike(LONG_VALUE) & v.try_cast("bigint").isNotNull())).alias(f"l{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(DOUBLE_VALUE)).alias(f"d{i}"),
            F.count_if(v.isNotNull() & ~v.isin("True", "False")).alias(f"b{i}"),
        ]
    counts = df.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        kind = (
            F.when(F.col(f"n{i}") == 0, F.lit("double"))
            .when(F.col(f"l{i}") == 0, F.lit("bigint"))
            .when(F.col(f"d{i}") == 0, F.lit("double"))
            .when(F.col(f"b{i}") == 0, F.lit("boolean"))
            .otherwise(F.lit("string"))
        )
        entries.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type")))
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


_EXTRA = "_extra_field"


def cast_inferred(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the types found by :func:`infer_types` (unlisted columns stay)."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if t != "string"})


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
    *,
    null_tokens: Iterable[str] = NULL_TOKENS,
    multiline: bool = True,
    infer: bool = False,
    reject_long_rows: bool = True,
    order_column: str | None = None,
) -> DataFrame:
    """Read headed CSV files.

    ``order_column`` adds a column that sorts the rows as they stand in the
    files, by path and then position; ``order_column="row_id"`` makes the
    result ready for cleaning, which keeps the first of repeated rows.

    With ``schema`` values are parsed to it (the cleaned types); without it
    every column is text, or, with ``infer``, typed by :func:`infer_types`
    (one aggregate over the data; dates are never inferred).  Quoted commas,
    doubled quotes and quoted line breaks are honoured (``multiline=False``
    splits files across tasks when no field holds a line break).  Text equal
    to a null token becomes null.  Without a schema, a row with more fields
    than the header fails the read when ``reject_long_rows`` (a row whose
    first extra field is empty is not noticed).  A missing path raises
    ``FileNotFoundError``; a file without columns raises ``RuntimeError``.
    """

    def placed(rows: DataFrame) -> DataFrame:
        if order_column is None:
            return rows
        place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("n"))
        return rows.select("*", place.alias(order_column))

    reader = spark.read.options(**_CSV_READ_OPTIONS).option("multiLine", str(bool(multiline)).lower())
    try:
        if schema is not None:
            df = reader.schema(schema).csv(path)
        else:
            df = reader.option("inferSchema", "false").csv(path)
        fields = df.schema.fields
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"CSV not found: {path}") from exc
        raise RuntimeError(f"cannot read CSV: {path}") from exc
    if not fields:
        raise RuntimeError(f"CSV has no columns: {path}")
    if schema is None and reject_long_rows:
        # Re-read with one spare trailing column: a value there means the row
        # is longer than its header.
        wide = T.StructType(list(df.schema.fields) + [T.StructField(_EXTRA, T.StringType())])
        df = placed(reader.schema(wide).csv(path))
        df = df.where(
            F.when(F.col(_EXTRA).isNull(), F.lit(True)).otherwise(
                F.raise_error(F.lit(f"a CSV row has more fields than the header: {path}")))
        ).drop(_EXTRA)
    else:
        df = placed(df)
    out = nullify_tokens(df, tokens=null_tokens)
    if schema is None and infer:
        types = {r["column_name"]: r["inferred_type"] for r in infer_types(out).collect()}
        out = cast_inferred(out, types)
    return out


def _written(field: T.StructField) -> Column:
    """The text of a column's values in a CSV line; null is empty."""
    value = F.col(quote_name(field.name))
    if isinstance(field.dataType, T.TimestampType):
        text = F.date_format(value, TIMESTAMP_FORMAT)
    elif isinstance(field.dataType, T.TimestampNTZType):
        text = F.replace(value.cast("string"), F.lit(" "), F.lit("T"))
    elif isinstance(field.dataType, T.StringType):
        text = F.when(value.rlike(_QUOTED), F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None) -> None:
    """Write ``df`` as a folder of headed CSV files, replacing an older one by default.

    Text with a comma, quote or line break in it, or white space at its start or end, is quoted, with quotes
    doubled; null is an empty field and the empty string a quoted empty field; dates and timestamps are ISO
    text.  With ``partition_by`` each value gets its own sub-folder, and only the
    sub-folders being written are replaced.

    Spark's own CSV writer can't quote for white space, so lines are written as text (files end in ``.txt``).
    """
    fields = [f for f in df.schema.fields if f.name != partition_by]
    names = (f.name for f in fields)
    header = ",".join('"' + n.replace('"', '""') + '"' if re.search(r'^$|[,"\r\n]|^\s|\s$', n) else n for n in names)
    line = F.concat_ws(",", *map(_written, fields)).alias("line")
    if partition_by is None:
        # The first row of each task brings the header.  One more row stands for a table without rows.
        rows = df.select(line).union(df.sparkSession.range(1, numPartitions=1).select(F.lit(None).cast("string")))
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        headed = rows.select(F.when(first, F.concat_ws("\n", F.lit(header), "line")).otherwise(F.col("line")).alias("line"))
        headed.write.mode(mode).option("maxRecordsPerFile", 0).text(path)
        return

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            keys = batch.column(0).unique()
            new = keys.filter(pa.array([k not in seen for k in keys.to_pylist()], pa.bool_()))
            seen.update(new.to_pylist())
            place, line = batch.schema.field("place").type, batch.schema.field("line").type
            yield pa.RecordBatch.from_arrays([new, pa.array([0] * len(new), place), pa.array([header] * len(new), line)], schema=batch.schema)
            yield batch

    # Within a task each folder's header comes first; the writer keeps rows that are sorted by folder as they are.
    rows = df.select(quote_name(partition_by), F.lit(1).alias("place"), line)
    headed = rows.mapInArrow(add_headers, rows.schema).sortWithinPartitions(quote_name(partition_by), "place").drop("place")
    writer = headed.write.mode(mode).option("maxRecordsPerFile", 0).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).text(path)
