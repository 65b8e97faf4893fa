"""Token-id files: one concatenated id array and Elias-Fano coded document boundaries.

A file holds the ids of its documents one after another (16 bits an id where the vocabulary
allows it, else 32), then two Elias-Fano sequences: where each document ends and its ``doc_id``.
Elias-Fano stores n ascending numbers below u in about 2 + log2(u / n) bits each and still gives
any single one at once, so a reader finds a document's ids without a table of 64-bit offsets.

Layout, little-endian: ids | ends | doc ids | footer (``_FOOTER``).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.arrays import text_blocks
from marquee.llm.tables import id_and_text, stored
from marquee.llm.tokenizing import STEP_BYTES, library_encoder

#: Magic, id width, documents without a doc_id, documents, lowest doc_id, bytes of both sequences.
_FOOTER = "<8sHQQqQQ"
_MAGIC = b"TOKENID1"
#: Every so many-th set bit has its position stored.
SAMPLE = 256


@dataclass
class EliasFano:
    """Ascending numbers >= 0: low bits packed as they are, high bits as a unary bit vector."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    _HEAD = struct.Struct("<QBQQQ")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        top = int(values[-1]) if n else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u4" if len(high) < 2**32 else "<u8"))

    def __getitem__(self, i: int) -> int:
        """The i-th number: select the i-th set bit from the nearest sample on."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, high = at // 8, int(self.high[at // 8]) >> at % 8 << at % 8
        while (ones := high.bit_count()) <= left:
            left -= ones
            byte += 1
            high = int(self.high[byte])
        for _ in range(left):
            high &= high - 1
        position = byte * 8 + (high & -high).bit_length() - 1
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return (position - i) << self.low_bits | chunk >> first % 8 & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        low = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        return ((ones - np.arange(self.count)) << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        head = self._HEAD.pack(self.count, self.low_bits, len(self.low), len(self.high), self.samples.nbytes)
        return b"".join([head, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, bits, low, high, samples = cls._HEAD.unpack_from(data)
        at = cls._HEAD.size
        wide = "<u4" if samples == 4 * -(-count // SAMPLE) else "<u8"
        return cls(count, bits, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low), np.frombuffer(data, wide, -(-count // SAMPLE), at + low + high))


class TokenFile:
    """Random access to one file."""

    def __init__(self, uri: str):
        files, path = FileSystem.from_uri(uri)
        self._file = files.open_input_file(path)
        size, foot = self._file.size(), struct.calcsize(_FOOTER)
        magic, width, self.unnamed, self.count, self.lowest, ends, names = struct.unpack(_FOOTER, self._file.read_at(foot, size - foot))
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token-id file")
        data = self._file.read_at(ends + names, size - foot - ends - names)
        self.ends, self._names = EliasFano.from_bytes(data[:ends]), EliasFano.from_bytes(data[ends:])
        self.dtype = np.dtype(f"<u{width}")

    def ids(self, first: int, last: int | None = None) -> np.ndarray:
        """The ids of document ``first``, or of all documents from it up to, not including, ``last``."""
        start = self.ends[first - 1] if first else 0
        stop = self.ends[(first + 1 if last is None else last) - 1]
        width = self.dtype.itemsize
        return np.frombuffer(self._file.read_at((stop - start) * width, start * width), self.dtype)

    def doc_ids(self) -> list[int | None]:
        return [None] * self.unnamed + (self._names.values() + self.lowest).tolist()

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, partitions: int | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write files in ascending ``doc_id`` order under ``folder``.

    Returns the list of files: ``part`` (their order), ``file``, ``n_docs`` and ``n_ids``.  Null
    texts count as empty and have the end id alone.  A null ``doc_id`` comes first; rows that share
    a ``doc_id`` stay side by side, ordered by text.  A repeated task writes a file of its own
    name, and only files in the list count, so a lost executor leaves nothing half done.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        files, place = FileSystem.from_uri(folder)
        uri = f"{folder}/part-{part:06d}-{uuid4().hex}.ids"
        files.create_dir(place)
        lengths, names, unnamed = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        with files.open_output_stream(FileSystem.from_uri(uri)[1], compression=None) as out:
            for block in text_blocks(batches, limit=STEP_BYTES):
                ids, counts = encoder.encode(block.column("text"))
                out.write(np.insert(ids, np.cumsum(counts), end_id).astype(f"<u{width}").tobytes())
                lengths.append(counts + 1)
                unnamed += block.column("doc_id").null_count
                names.append(block.column("doc_id").drop_null().to_numpy())
            ends, doc_ids = np.cumsum(np.concatenate(lengths)), np.concatenate(names)
            lowest = int(doc_ids[0]) if len(doc_ids) else 0
            coded = [EliasFano.of(ends).to_bytes(), EliasFano.of(doc_ids - lowest).to_bytes()]
            out.write(b"".join(coded) + struct.pack(_FOOTER, _MAGIC, width, unnamed, len(ends), lowest, *map(len, coded)))
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [uri], "n_docs": [len(ends)], "n_ids": [int(ends[-1]) if len(ends) else 0]})

    rows = id_and_text(docs).repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(rows.mapInArrow(write, "part int, file string, n_docs long, n_ids long"), f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files under ``folder``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (binary, 32-bit little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                tokens = TokenFile(uri)
                names, ends = pa.array(tokens.doc_ids(), pa.int64()), np.concatenate([[0], tokens.ends.values()]).astype(np.int64)
                first = 0
                while first < tokens.count:
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + STEP_BYTES // 4, "right")) - 1)
                    ids = tokens.ids(first, last).astype("<u4")
                    bounds = pa.array((ends[first : last + 1] - ends[first]) * 4, pa.int64())
                    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, bounds.buffers()[1], pa.py_buffer(ids)]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([names[first:last], pa.array(ends[first:last] + start), pa.array(np.diff(ends[first : last + 1])), values], ["doc_id", "start", "n_tokens", "ids"])
                    first = last
                tokens.close()

    # One row per file.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = spark.read.parquet(f"{folder}/files.parquet").select("part", "file", before.alias("start"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
