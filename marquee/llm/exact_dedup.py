"""Exact deduplication as a stream with disk-backed state.

Every text has a digest of its white-space-normalised form.  A streaming aggregation keeps, per
digest and without expiry, the smallest ``doc_id``, where that text lies and how many there are;
the state lives in RocksDB on the executors' disks and in the checkpoint.  Digests that occur more
than once are hits, and the full bytes of hits are compared before anything counts as a copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, run_folder, stored

#: State on the executors' disks; each store takes only the space that it fills, and all of an executor's share their memory.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "2",
}

#: Groups with more than one in this many rows are joined apart from the others.
LARGE_GROUPS = 1000


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _disk_backed_state(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def follow_copies(arrivals: DataFrame, folder: str) -> None:
    """Take in all rows of the streaming table ``arrivals`` that have not been seen yet.

    ``arrivals`` has ``digest``, ``doc_id`` and ``locator``.  ``folder`` holds the checkpoint and
    what each batch changed; calling this again with the same folder continues from there, and a
    batch that is repeated after a failure replaces its own output.
    """
    groups = arrivals.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.min_by("locator", "doc_id").alias("locator"), F.count("*").alias("group_size"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    with _disk_backed_state(arrivals.sparkSession):
        stream = groups.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
        stream.trigger(availableNow=True).foreachBatch(write).start().awaitTermination()


def known_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The current ``keep_id``, ``locator`` and ``group_size`` of each digest.

    A later batch only lowers the identifier and raises the size, so no batch order is needed.
    """
    changes = spark.read.schema("digest string, keep_id long, locator string, group_size long").parquet(f"{folder}/groups/*")
    return changes.groupBy("digest").agg(F.min("keep_id").alias("keep_id"), F.min_by("locator", "keep_id").alias("locator"), F.max("group_size").alias("group_size"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.

    Of texts that are equal after normalising white space, the smallest ``doc_id`` stays.  Null
    counts as empty, and empty texts are copies of one another.  Rows with the same ``doc_id`` and
    text are kept or dropped together; a null ``doc_id`` stays only if its whole group has none.
    ``locator`` names the file that holds the text that stays.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-dedup")
    texts = id_and_text(docs).select("doc_id", normalised(F.col("text")).alias("text"))
    texts = texts.select("doc_id", digest(F.col("text")).cast("string").alias("digest"), "text")
    seen = stored(texts.select("doc_id", "digest", F.input_file_name().alias("locator")), f"{folder}/digests")
    follow_copies(spark.readStream.schema(seen.schema).parquet(f"{folder}/digests"), folder)
    groups = known_groups(spark, folder)

    # Grouping by the text itself compares the full bytes of hits.  Copies meet in their task, before the shuffle.
    classes = texts.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    clashes = stored(classes.groupBy("digest").count().where("count > 1").select("digest"), f"{folder}/clashes")

    # Fewer than LARGE_GROUPS groups can be this large.  They are broadcast, so their rows stay where they are.
    rows = seen.select("doc_id", "digest")
    large = stored(groups.where(F.col("group_size") > rows.count() / LARGE_GROUPS), f"{folder}/large")
    small = rows.join(F.broadcast(large.select("digest")), "digest", "left_anti").join(groups, "digest")
    found = rows.join(F.broadcast(large), "digest").unionByName(small)
    columns = ["doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "digest", "locator"]
    if clashes.isEmpty():
        return found.select(*columns)
    # Different texts with one digest: their classes come from the texts.
    clashing = texts.join(clashes, "digest", "left_semi")
    apart = clashing.join(classes.join(clashes, "digest", "left_semi"), ["digest", "text"]).withColumn("locator", F.lit(None).cast("string"))
    return found.join(clashes, "digest", "left_anti").select(*columns).unionByName(apart.select(*columns))
