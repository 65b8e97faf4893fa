"""The stored catalogue table: a Parquet folder with replace, append or fail writes.

* ``replace`` stores the input instead of what the table held.  The new table is
  written whole before it takes the old one's place, so a replace that fails changes nothing.  One
  whose input is read from the table itself is refused.
* ``append`` adds the rows without deduplicating; columns are aligned by
  name to the stored schema (absent ones null, values cast to the stored
  types) and an input column the table lacks is an error.
* ``fail`` creates a missing table and raises ``ValueError`` on an existing one.

Every mode creates a missing table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.files import move, qualified_path

logger = logging.getLogger(__name__)

WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}
DEFAULT_VIEW = "titles"


def check_mode(mode: str) -> str:
    """The Spark save mode for a store mode; unknown modes raise ``ValueError``."""
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be 'replace', 'append' or 'fail', not {mode!r}")
    return WRITE_MODES[mode]


def table_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the table at ``path``, or None when there is no table."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def _table_roots(df: DataFrame) -> set[str]:
    """Root folders of every file table that the plan of ``df`` or any subquery in it reads."""
    plan = df._jdf.queryExecution().analyzed()
    plans = [plan]
    subqueries = plan.subqueriesAll()
    plans += [subqueries.apply(i) for i in range(subqueries.size())]
    roots = set()
    for p in plans:
        leaves = p.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                paths = leaf.relation().location().rootPaths()
                roots |= {qualified_path(df.sparkSession, paths.apply(i).toString()) for i in range(paths.size())}
    return roots


def reads_path(df: DataFrame, path: str) -> bool:
    """True when ``df`` reads the table at ``path``, a part of it or a folder that holds it."""
    target = qualified_path(df.sparkSession, path).rstrip("/") + "/"
    return any(r.startswith(target) or target.startswith(r) for r in (root.rstrip("/") + "/" for root in _table_roots(df)))


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name from ``df``, null-filling and casting.

    Raises ``ValueError`` when ``df`` has a column that ``schema`` lacks.
    """
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the stored table: {sorted(extra)}")
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, path: str, mode: str = "replace", columns: Sequence[str] | None = None) -> None:
    """Store ``df`` (optionally only ``columns``) at ``path`` in ``mode``.

    A replaced table is kept beside the new one (see :func:`exchange_table`); where it lies is logged.
    """
    save_mode = check_mode(mode)
    spark = df.sparkSession
    if columns is not None:
        df = df.select(*columns)
    existing = table_schema(spark, path)
    if mode == "fail" and existing is not None:
        raise ValueError(f"table already exists: {path}")
    if mode == "replace" and existing is not None and reads_path(df, path):
        raise ValueError(f"refusing to replace {path}: the written rows are read from it")
    if mode == "replace" and existing is not None:
        logger.info("the table before this replace is in %s", exchange_table(df, path))
        return
    if mode == "append" and existing is not None:
        df = align_to_schema(df, existing)
    if mode == "fail":
        save_mode = "errorifexists"
    try:
        df.write.mode(save_mode).parquet(path)
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" in str(exc) or "already exists" in str(exc):
            raise ValueError(f"table already exists: {path}") from exc
        raise


def exchange_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` by ``df``, which may be computed from that table.

    The new table is written whole beside the old one before it takes its name, so a run that fails
    leaves the old one as it was.  The old table is kept; its new path is returned.  On object stores
    a rename copies the files, and readers may find no table while it lasts.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    written, before = f"{path.rstrip('/')}.new-{run}", f"{path.rstrip('/')}.before-{run}"
    df.write.parquet(written)
    move(spark, path, before)
    try:
        move(spark, written, path)
    except Exception:
        move(spark, before, path)
        raise
    return before


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored table, columns and types as stored."""
    return spark.read.parquet(path)


def query_table(spark: SparkSession, path: str, query: str | None = None, view: str = DEFAULT_VIEW) -> DataFrame:
    """Run ``query`` against the stored table registered as the temp view ``view``.

    Without a query (or with an empty one) the whole table is returned.
    """
    read_table(spark, path).createOrReplaceTempView(view)
    return spark.sql(query or f"SELECT * FROM {view}")
