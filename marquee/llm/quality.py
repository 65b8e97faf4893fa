"""Text quality from the bytes of the whole document: a small convolutional network in NumPy.

Every byte has a learnt vector.  Learnt filters look at chunks of ``WIDTH`` bytes, each beginning ``STEP``
bytes after the one before, until the document's end, and also learn from whether a chunk repeats what stands
shortly before it.  The highest response of each filter anywhere
in the document, combined by two more layers, gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import text_blocks
from marquee.llm.tables import id_and_text

#: Labelled documents that the network is fitted on, at most, of either label.
SAMPLE = 900
WIDTH, STEP = 16, 4
VECTOR, FILTERS, HIDDEN = 8, 32, 16
#: How far back a chunk looks for itself, in bytes.
NEAR = 48
#: Chunks that are worked on at a time; a longer document is done in several steps.
_CHUNKS = 16_384


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each one's chunks begin, with the end.

    Zeros between the texts keep chunks apart, and the place where each begins is a multiple of ``STEP``.
    """
    padded = [t + bytes(NEAR + -len(t) % STEP) for t in texts]
    return np.frombuffer(b"".join([*padded, bytes(WIDTH)]), np.uint8), np.cumsum([0, *(len(t) // STEP for t in padded)])


def _repeats(data: np.ndarray, first: int, last: int) -> np.ndarray:
    """1 for each of these chunks that also stands at most ``NEAR`` bytes earlier."""
    begin = max(0, first * STEP - NEAR)
    part = data[begin : last * STEP + WIDTH - STEP]
    found = np.zeros(len(part), bool)
    for back in range(1, NEAR + 1):
        run = part[back:] == part[:-back]
        for n in (1, 2, 4, 8):  # runs of 2, 4, 8 and 16 equal bytes
            run = run[:-n] & run[n:]
        found[back : back + len(run)] |= run
    return (found & (part != 0))[first * STEP - begin :: STEP][: last - first].astype(np.float32)


class Network:
    """The weights, and the passes through them."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, by: rng.normal(0, by, shape).astype(np.float32)
        self.weights = {
            "bytes": normal(256, VECTOR, by=0.5),
            "filters": normal(WIDTH * VECTOR, FILTERS, by=(WIDTH * VECTOR) ** -0.5), "filter bias": np.zeros(FILTERS, np.float32),
            "repeat": normal(FILTERS, by=1.0),
            "hidden": normal(FILTERS, HIDDEN, by=FILTERS**-0.5), "hidden bias": np.zeros(HIDDEN, np.float32),
            "out": normal(HIDDEN, by=HIDDEN**-0.5), "out bias": np.zeros(1, np.float32),
        }

    def pooled(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's highest response of each filter and, while learning, the chunk that has it."""
        w, n = self.weights, len(bounds) - 1
        most, where = np.full((n, FILTERS), -np.inf, np.float32), np.zeros((n, FILTERS), np.int64)
        for a in range(0, bounds[-1], _CHUNKS):
            b = min(a + _CHUNKS, bounds[-1])
            vectors = w["bytes"][data[a * STEP : b * STEP + WIDTH - STEP]]
            chunks = np.lib.stride_tricks.as_strided(vectors, (b - a, WIDTH * VECTOR), (STEP * vectors.strides[0], vectors.itemsize))
            found = np.ascontiguousarray(chunks) @ w["filters"]
            repeats = np.flatnonzero(_repeats(data, a, b))
            found[repeats] += w["repeat"]
            here = np.arange(np.searchsorted(bounds, a, "right") - 1, np.searchsorted(bounds, b))
            heads = np.maximum(bounds[here], a) - a
            best = np.maximum.reduceat(found, heads)
            if self.learning:
                at = np.stack([x.argmax(0) for x in np.split(found, heads[1:])]) + heads[:, None] + a
                where[here] = np.where(best > most[here], at, where[here])
            most[here] = np.maximum(most[here], best)
        return most + w["filter bias"], where

    learning = False

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of each document; ``data`` holds their bytes, joined."""
        w = self.weights
        pooled = np.maximum(self.pooled(data, bounds)[0], 0)
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden bias"], 0)
        return 1 / (1 + np.exp(-np.clip((hidden @ w["out"] + w["out bias"]).astype(np.float64), -30, 30)))

    def slopes(self, data: np.ndarray, bounds: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss.  Only the chunks with the highest responses take part."""
        w, n = self.weights, len(labels)
        most, where = self.pooled(data, bounds)
        pooled = np.maximum(most, 0)
        before = pooled @ w["hidden"] + w["hidden bias"]
        hidden = np.maximum(before, 0)
        p = 1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["out bias"], -30, 30)))
        error = (weight * (p - labels) / n).astype(np.float32)
        back = error[:, None] * w["out"] * (before > 0)
        up = back @ w["hidden"].T * (most > 0)
        document, filters = np.nonzero(up)
        chunks = where[document, filters]
        windows = data[chunks[:, None] * STEP + np.arange(WIDTH)]
        pull = up[document, filters]
        by_filter = np.zeros((FILTERS, WIDTH * VECTOR), np.float32)
        np.add.at(by_filter, filters, pull[:, None] * w["bytes"][windows].reshape(len(windows), -1))
        repeats = _repeats(data, 0, bounds[-1])[chunks]
        by_byte = np.zeros_like(w["bytes"])
        np.add.at(by_byte, windows.ravel(), (pull[:, None] * w["filters"].T[filters]).reshape(-1, VECTOR))
        return {
            "bytes": by_byte, "filters": by_filter.T, "filter bias": up.sum(0), "repeat": np.bincount(filters, pull * repeats, FILTERS), "hidden": pooled.T @ back, "hidden bias": back.sum(0),
            "out": hidden.T @ error, "out bias": error.sum(keepdims=True),
        }

    def learn(self, texts: list[bytes], labels: np.ndarray, weight: np.ndarray, rounds: int = 16, batch: int = 32, rate: float = 4e-3, seed: int = 6) -> None:
        """Fit by Adam over ``rounds`` passes through the texts."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step, self.learning = 0, True
        for turn in range(rounds):
            order = rng.permutation(len(texts))
            for a in range(0, len(order), batch):
                chosen = order[a : a + batch]
                data, bounds = joined([texts[i] for i in chosen])
                step += 1
                for k, slope in self.slopes(data, bounds, labels[chosen], weight[chosen]).items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope * slope - square[k])
                    size = rate * (1 - turn / rounds) / (1 - 0.9**step)
                    self.weights[k] -= size * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
        self.learning = False


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Fit the network on up to ``sample`` documents of either label, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality``; nulls and documents with both labels are not used.
    The loss counts both labels as often as they occur in all the labels.  None if either label is missing.
    """
    labels = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["quality"].cast("int").alias("quality")).dropna()
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most").drop("most")
    known = {r.quality: r.n for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect() if r.quality in (0, 1)}
    if len(known) < 2:
        return None
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    chosen = labels.where("quality = 1").orderBy(*by_hash).limit(sample).union(labels.where("quality = 0").orderBy(*by_hash).limit(sample))
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id").orderBy(*by_hash).select(F.col("text").cast("binary").alias("text"), "quality").toArrow()
    y = rows.column("quality").to_numpy().astype(np.float32)
    if not 0 < y.sum() < len(y):
        return None
    share = np.array([known[k] / (y == k).sum() for k in (0, 1)])[y.astype(int)]
    network = Network()
    network.learn(rows.column("text").to_pylist(), y, (share / share.mean()).astype(np.float32))
    return network


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every whole text.

    ``labels`` (``doc_id``, ``quality``) are learnt from and never looked up in scoring.  Without labels of both
    kinds every score is 0.5.  Null texts count as empty and have a score like any other; repeated rows stay.
    """
    network = train(docs, labels)
    rows = id_and_text(docs)
    if network is None:
        return rows.select("doc_id", F.lit(0.5).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(model.value.scores(*joined(block.column("text").to_pylist())))], ["doc_id", "score"])

    return rows.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(score, "doc_id long, score double")
