"""Column handling and shared folders for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.workspace import new_run_folder


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` (null: empty), whatever other columns there are."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, resolved as Spark's own readers and writers resolve it."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where).toString()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, with its scheme."""
    return qualified(spark, new_run_folder(spark, name))


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written as Parquet and read back, so that later steps do not repeat its work."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
