"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where labels made by deterministic coin tossing have a local maximum.
A label depends on a few symbols to its left only, so equal passages are cut alike wherever they
stand.  Each phrase gets a name from its content, the names are parsed again in the same way, and so
on, which gives phrases about three times longer on every level.  The fingerprint keeps the
smallest hashed names of the upper levels; the share that two fingerprints have in common
estimates how much of their phrases the texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import code_points, mix, text_blocks
from marquee.llm.tables import id_and_text

#: Names in a fingerprint, and the levels that they come from.
NAMES = 64
LEVELS = (2, 3, 4)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | _ONE
#: Characters parsed in one step, few enough for the arrays to stay in a core's cache.
_STEP_CHARS = 200_000


def _toss(labels: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Shorter labels: where each differs from the one before, and its bit there.  Neighbours stay different."""
    low = labels.copy()
    low[1:] ^= labels[:-1]
    low[heads] = ~low.dtype.type(0)
    low &= ~low + low.dtype.type(1)
    return np.bitwise_count(low - low.dtype.type(1)) << 1 | ((labels & low) != 0)


def _parse(symbols: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of several sequences, which begin at ``heads``, and where each sequence's phrases begin."""
    # A run of one symbol becomes one symbol, so that neighbours differ.
    new = np.empty(len(symbols), bool)
    new[0] = True
    np.not_equal(symbols[1:], symbols[:-1], out=new[1:])
    new[heads] = True
    at = np.flatnonzero(new)
    labels, heads = symbols[at], np.searchsorted(at, heads)
    runs = np.diff(at, append=len(symbols))
    symbols = labels.astype(np.uint64)
    long = np.flatnonzero(runs > 1)
    symbols[long] = mix(symbols[long] + runs[long].astype(np.uint64) * _STEP)
    for _ in range(4):
        labels = _toss(labels, heads)
    # Phrases begin at local maxima and at the start of a sequence.
    cut = np.zeros(len(labels), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[heads - 1] = False  # the last symbol of the sequence before has no right neighbour
    cut[heads] = True
    begin = np.flatnonzero(cut)
    # Six labels rise and fall within a few symbols, so places in a phrase are small numbers.
    place = np.arange(len(symbols)) - np.repeat(begin, np.diff(begin, append=len(symbols)))
    symbols += _ONE
    symbols *= _FACTORS[place]
    return mix(np.add.reduceat(symbols, begin)), np.searchsorted(begin, heads)


def fingerprint(texts: list[str]) -> list[np.ndarray]:
    """The fingerprint of each text: up to ``NAMES`` ascending 32-bit names, none for an empty text."""
    found, full, held = [np.zeros(0, np.uint32)] * len(texts), [], 0
    for i, text in enumerate(texts):
        if text:
            full.append(i)
            held += len(text)
        if full and (held > _STEP_CHARS or i == len(texts) - 1):
            _fingerprint_into(found, texts, full)
            full, held = [], 0
    return found


def _fingerprint_into(found: list[np.ndarray], texts: list[str], full: list[int]) -> None:
    symbols, bounds = code_points([texts[i] for i in full])
    heads = bounds[:-1]
    levels = []
    for level in range(1, max(LEVELS) + 1):
        symbols, heads = _parse(symbols, heads)
        if level in LEVELS:
            levels.append(((mix(symbols ^ np.uint64(level)) >> np.uint64(32)).astype(np.uint32), np.append(heads, len(symbols))))
    for k, i in enumerate(full):
        names = np.unique(np.concatenate([n[b[k] : b[k + 1]] for n, b in levels]))
        found[i] = names[:NAMES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases in common: of the smallest names of both, those in either's.  Two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.union1d(a, b)[:NAMES]
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def as_hex(names: np.ndarray) -> str:
    return names.astype(">u4").tobytes().hex()


def edited(text: str, other: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _with_next(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into ranges of ``doc_id``, descending within ``range``; each range ends with a copy of the row that follows it (``borrowed``)."""
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The ranges' largest ids: as many numbers as there are partitions.
    tops = docs.select(F.percentile_approx("doc_id", [(i + 1) / n for i in range(n)], 100 * n).alias("t"), F.max("doc_id").alias("m")).first()
    tops = np.unique(np.array([*(tops.t or []), *([tops.m] if tops.m is not None else [])], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            ids = batch.column("doc_id").to_numpy()
            place = np.searchsorted(tops, ids)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64()), pa.array(np.zeros(len(ids), bool))], ["doc_id", "text", "range", "borrowed"])
            first = np.flatnonzero(tops[place] == ids) if len(ids) else place
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(first)).columns, pa.array((place[first] + 1) % len(tops) if len(ids) else place, pa.int64()), pa.array(np.ones(len(first), bool))], ["doc_id", "text", "range", "borrowed"])

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "doc_id long, text string, range long, borrowed boolean")
    return dealt.repartitionById(n, F.col("range").cast("int")).sortWithinPartitions("range", "borrowed", F.desc("doc_id"), "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the same text edited with the start of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint``
    (hex), ``near_edited`` and ``near_next`` (0 to 1).  The next document is the one with the next
    smaller ``doc_id``, after the last the largest; a single document is its own.  Null texts count
    as empty; an empty text has an empty fingerprint.  Rows without a ``doc_id`` have no place in the order and are
    left out; rows that share one follow each other in order of text.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row of the block before: id, range, text, fingerprint
        for block in text_blocks(batches):
            texts = block.column("text").to_numpy(zero_copy_only=False).tolist()
            rows = list(zip(block.column("doc_id").to_pylist(), block.column("range").to_pylist(), block.column("borrowed").to_pylist(), texts, fingerprint(texts)))
            if waiting:
                rows.insert(0, waiting)
            waiting = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[2] and a[1] == b[1]]
            changed = [edited(a[3], b[3]) for a, b in pairs]
            prints = fingerprint(changed)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([a[0] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                    pa.array([as_hex(a[4]) for a, _ in pairs], pa.string()),
                    pa.array([as_hex(p) for p in prints], pa.string()),
                    pa.array([likeness(a[4], p) for (a, _), p in zip(pairs, prints)], pa.float64()),
                    pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_next(id_and_text(docs)).mapInArrow(parse, columns)
