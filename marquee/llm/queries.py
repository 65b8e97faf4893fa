"""Ready-made jobs over the tables ``documents``, ``pages`` and ``labels`` of a folder.

Each takes the session and the folder, runs one operator over the whole table and returns one row
per document, page or piece.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.exact_dedup import find_copies
from marquee.llm.fingerprints import fingerprint_documents
from marquee.llm.near_dedup import find_near_copies
from marquee.llm.packing import pack
from marquee.llm.personal_data import KINDS, find_personal_data
from marquee.llm.quality import score_quality
from marquee.llm.secret_scan import PATTERNS, find_secrets
from marquee.llm.tables import run_folder, stored
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.toxicity import score_toxicity
from marquee.llm.vector_codes import compress_vectors
from marquee.llm.warc import read_archives, write_archives

#: Id that ends a document.
END_ID = 2
SEQUENCE_LENGTH = 1024
#: Documents from this score on are toxic.
TOXIC = 0.7
#: Documents from this score on are good.
GOOD = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy group of every document."""
    found = find_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    files = write_archives(_table(spark, folder, "pages"), run_folder(spark, "archives"))
    number = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    records = read_archives(files).where("damage is null")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return find_near_copies(_table(spark, folder, "documents")).select("doc_id", "class_id", "kept")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprint_documents(_table(spark, folder, "documents"))


def tokenize_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and describe what is read back."""
    target = run_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in the packed training sequences."""
    return pack(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)


def _listed(spans: str, kept: str = "true") -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.expr(f"array_join(transform(filter({spans}, s -> {kept}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def _counted(kinds: tuple[str, ...], kept: str = "true") -> list[Column]:
    return [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}' and {kept})) as long)").alias(f"n_{k}") for k in kinds]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the spans that fit the exact rules, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *_counted(KINDS, "s.certain"), F.sha2(_listed("spans", "s.certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *_counted(tuple(PATTERNS)), F.sha2(_listed("spans", "s.kind != 'entropy'"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def _held_out() -> Column:
    """Whether a document's labels are kept for measuring and never learnt from: a third of all."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of every document, learnt from two thirds of the labels."""
    scored = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, learnt from two thirds of the labels."""
    scored = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings, the error per label, and a digest of the codebooks."""
    codes, books = compress_vectors(_table(spark, folder, "embeddings"), keep=("label",))
    if books is not None:
        codes = stored(codes, run_folder(spark, "vector-codes"))
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = F.lit(books and books.sha256()).cast("string").alias("codebooks_sha256")
    return codes.join(sums, F.expr("label <=> of")).select("vec_id", code.alias("code"), "error", "label_error", digest)
