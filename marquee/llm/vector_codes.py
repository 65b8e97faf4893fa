"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to whole numbers, so that codebooks and codes are the same however Spark deals
the rows.  The nearest entry is found by Orchard's search: every entry has a list of all entries by
distance; the search follows the list of the best entry so far, starts over in the list of any better one, skips
what it has measured, and ends at the first entry beyond twice the current distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this before they are rounded down.
SCALE = 4096
#: Scaled components up to this size have squared distances that fit 64 bits.
LARGEST = 1 << 26
_BLOCK = 16_384


class Neighbours:
    """The entries of one codebook with each entry's list of all entries, nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the lowest of several, and its squared distance."""
        n, size = len(points), len(self.entries)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(1)
        seen = np.zeros((n, size), bool)
        seen[:, 0] = True
        active = np.arange(n)
        while len(active):
            entry = self.lists[best[active], place[active]]
            # Beyond twice the current distance (four times its square) no entry can be as near.
            within = self.apart[best[active], entry] <= 4 * distance[active]
            active, entry = active[within], entry[within]
            new = ~seen[active, entry]
            at, to = active[new], entry[new]
            seen[at, to] = True
            found = ((points[at] - self.entries[to]) ** 2).sum(1)
            better = (found < distance[at]) | (found == distance[at]) & (to < best[at])
            place[active] += 1
            at = at[better]
            best[at], distance[at], place[at] = to[better], found[better], 0
            active = active[place[active] < size]
        return best, distance


@dataclass(frozen=True)
class Codebooks:
    """``entries`` by part, entry and component."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``vector`` and the columns ``keep`` of the rows whose vector has no null or non-finite component."""
    vector = vectors[vector_col].cast("array<double>")
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vector.alias("vector"), *(vectors[c] for c in keep))
    return rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _scaled(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of an Arrow column as whole numbers, one row each."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * SCALE)
    if len(values) != len(column) * length or (len(column) and (np.diff(column.offsets.to_numpy()) != length).any()):
        raise ValueError(f"a vector does not have {length} components")
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // SCALE}")
    return values.astype(np.int64).reshape(len(column), length)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK):
            yield batch.slice(start, _BLOCK)


def train_codebooks(rows: DataFrame) -> Codebooks | None:
    """Codebooks for the ``PARTS`` equal parts of the vectors of :func:`whole_vectors`; None if there are none.

    Each codebook starts as that part of the ``ENTRIES`` vectors with the smallest ids (fewer if there are
    fewer; of equal ids, the smaller vector first).  Each of ``ROUNDS`` rounds moves every entry to the
    mean, rounded down, of the parts nearest to it; an entry without any stays.  A task reports one sum per entry,
    so what is shuffled and what reaches the driver does not grow with the vectors.
    """
    first = rows.orderBy("vec_id", "vector").limit(ENTRIES).select("vector").toArrow().column("vector").combine_chunks()
    if not len(first):
        return None
    length = len(first[0])
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    width = length // PARTS
    entries = _scaled(first, length).reshape(-1, PARTS, width).swapaxes(0, 1).copy()
    size = entries.shape[1]

    for _ in range(ROUNDS):
        current = entries

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = [Neighbours(book) for book in current]
            counts, sums = np.zeros((PARTS, size), np.int64), np.zeros((PARTS, size, width), np.int64)
            for block in _blocks(batches):
                points = _scaled(block.column("vector"), length).reshape(-1, PARTS, width)
                for part, book in enumerate(books):
                    nearest, _ = book.nearest(points[:, part])
                    counts[part] += np.bincount(nearest, minlength=size)
                    np.add.at(sums[part], nearest, points[:, part])
            part, entry = np.nonzero(counts)
            parts = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * width), pa.array(sums[part, entry].ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), parts], ["part", "entry", "n", "sums"])

        found = rows.select("vector").mapInArrow(gather, "part long, entry long, n long, sums array<long>")
        totals = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums")).collect()
        entries = current.copy()
        for r in totals:
            entries[r.part, r.entry] = [s // r.n for s in r.sums]
    return Codebooks(entries)


def encode_vectors(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with ``codes`` (the nearest entry of each part) and ``error`` (squared distances, summed) for ``vector``."""
    parts, _, width = books.entries.shape
    others = [c for c in rows.columns if c != "vector"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Neighbours(book) for book in books.entries]
        for block in _blocks(batches):
            points = _scaled(block.column("vector"), parts * width).reshape(-1, parts, width)
            codes, errors = (np.stack(x, 1) for x in zip(*(s.nearest(points[:, i]) for i, s in enumerate(searches))))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts), pa.array(codes.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in others), lists, pa.array(errors.sum(1))], [*others, "codes", "error"])

    schema = rows.drop("vector").schema.add("codes", T.ArrayType(T.IntegerType())).add("error", "long")
    return rows.mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all usable vectors, with the columns ``keep``, and the codebooks to read them by.

    Rows whose vector is null or holds a null or non-finite component are left out.  All others must
    have the same number of components.  Repeated rows stay; without usable vectors there are no rows and no codebooks.
    """
    rows = whole_vectors(vectors, id_col, vector_col, keep)
    books = train_codebooks(rows)
    if books is None:
        schema = rows.drop("vector").schema.add("codes", T.ArrayType(T.IntegerType())).add("error", "long")
        return vectors.sparkSession.createDataFrame([], schema), None
    return encode_vectors(rows, books), books
