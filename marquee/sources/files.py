"""Paths and single small files, resolved as Spark's own readers and writers resolve them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, the default file system's where it names none."""
    where, files = _resolve(spark, path)
    return files.makeQualified(where).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    where, files = _resolve(spark, path)
    return files.exists(where)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give the file or folder ``source`` the name ``target``, which must be free."""
    where, files = _resolve(spark, source)
    to, _ = _resolve(spark, target)
    if files.exists(to) or not files.rename(where, to):
        raise OSError(f"cannot move {source} to {target}")


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as one UTF-8 file, replacing an older one; parent folders are created."""
    where, files = _resolve(spark, path)
    out = files.create(where, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
