"""Prepare a text corpus for training: filter, deduplicate, mask and pack ``documents``.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and ``<folder>/labels.parquet``.  Each
stage works on everything that the one before it kept; its result is written to the shared
checkpoint folder and read again, so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.exact_dedup import find_copies, normalised, sha256
from marquee.llm.near_dedup import find_near_copies
from marquee.llm.packing import pack
from marquee.llm.personal_data import mask_personal_data
from marquee.llm.queries import END_ID, SEQUENCE_LENGTH, TOXIC, tokenizer_file
from marquee.llm.tables import run_folder, stored
from marquee.llm.toxicity import drop_toxic
from marquee.operators.cleaning import keep_first


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"), TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of all that are equal but for white space: one with the smallest ``doc_id``, if any has one."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("keep_id"), F.col("digest").alias("keep_digest")).distinct()
    digest = sha256(normalised(F.coalesce("text", F.lit(""))))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", digest.alias("digest"))
    first = rows.join(kept, F.expr("digest = keep_digest and doc_id <=> keep_id"), "left_semi")
    return keep_first(first, ["digest"], ["doc_id"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate class.  Rows without a ``doc_id`` of their own stay."""
    rejected = find_near_copies(docs).where("not kept").select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash"))
    # Texts that share a doc_id are told apart by their hash.
    same = (docs["doc_id"] == rejected["copy_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == rejected["copy_hash"])
    return docs.join(rejected, same, "left_anti")


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Say where each piece of each document goes in the training sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{target}/stage-{i}")
    return docs
