"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only whether a document is toxic.  Words and word beginnings that are far more frequent in
toxic documents mark its toxic tokens, and the field learns from these tokens.  In scoring,
forward-backward passes over each sentence give every word's probability to be toxic; the sum and
the highest of them give the document's score by a small logistic model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import Words, mix, text_blocks
from marquee.llm.tables import id_and_text

#: Labelled documents that the model is fitted on, at most, of either label.
SAMPLE = 800
#: Characters at the start of a word that are features, besides the whole word.
BEGINNINGS = (4, 5, 6, 7)
#: Words with this probability are reported as toxic.
TOXIC_WORD = 0.5
BUCKETS = 1 << 18
_BLOCK = 1_000_000


def _features(words: Words) -> np.ndarray:
    """Feature numbers of each word: one column for the word and one per beginning."""
    columns = [words.hash(), *(words.hash(n) for n in BEGINNINGS)]
    return np.stack([(mix(h + np.uint64(i)) >> np.uint64(46)).astype(np.int32) for i, h in enumerate(columns)], 1)


def _sentences(texts: list[str], words: Words) -> np.ndarray:
    """Indexes of the words that begin a sentence; texts end sentences too."""
    ends = np.zeros(words.text_starts[-1] + 1, np.int32)
    joined = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    np.cumsum(np.isin(joined, np.array([ord(c) for c in ".!?\n。！？"], np.uint32)), out=ends[1:])
    passed = ends[words.start]
    new = np.ones(len(passed), bool)
    new[1:] = (passed[1:] > passed[:-1]) | (words.text[1:] != words.text[:-1])
    return np.flatnonzero(new)


@dataclass
class Tagger:
    """Weights of features, a bias, and of a toxic word before and after another one."""

    weights: np.ndarray
    bias: float = -3.0
    follow: float = 0.0
    #: Of the document's score: constant, log of expected toxic words, highest probability, their share.
    score: tuple[float, ...] = (-4.0, 2.0, 4.0, 0.0)

    def marginals(self, features: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each word to be toxic, and that of both it and the word before it.

        ``heads`` are the sentences' first words, which have no word before them (probability 0).  With two labels
        the forward and backward vectors are ratios, computed for all sentences at once, word by word.
        """
        n = len(features)
        if not n:
            return np.zeros(0), np.zeros(0)
        odds = np.exp(np.clip(sum(self.weights[column] for column in features.T) + self.bias, -30, 30))
        lengths = np.diff(heads, append=n)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = heads[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
        again = np.exp(self.follow)
        ahead, behind = np.empty(n), np.ones(n)
        ahead[first] = odds[first]
        for t in range(1, len(active)):
            at = first[: active[t]] + t
            before = ahead[at - 1]
            ahead[at] = odds[at] * (1 + again * before) / (1 + before)
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            after = odds[at] * behind[at]
            behind[at - 1] = (1 + again * after) / (1 + after)
        both, pairs = ahead * behind, np.zeros(n)
        left, right = ahead[:-1], odds[1:] * behind[1:]
        pairs[1:] = again * left * right / (1 + left + right + again * left * right)
        pairs[heads] = 0
        return both / (1 + both), pairs

    def learn(self, features: np.ndarray, heads: np.ndarray, toxic: np.ndarray, rounds: int = 40, rate: float = 0.5) -> None:
        """Gradient steps on the likelihood of the tokens' labels."""
        squares = np.full(BUCKETS, 1e-3)
        inner = np.ones(len(features), bool)
        inner[heads] = False
        after = np.flatnonzero(inner)
        pairs, total = (toxic[after] & toxic[after - 1]).sum(), 1e-3
        for _ in range(rounds):
            p, together = self.marginals(features, heads)
            slope = toxic - p
            step = sum(np.bincount(column, slope, BUCKETS) for column in features.T) - 0.01 * self.weights
            squares += step * step
            self.weights += rate * step / np.sqrt(squares)
            self.bias += rate * slope.sum() / max(1.0, len(slope) ** 0.5 * 10)
            pull = pairs - together.sum()
            total += pull * pull
            self.follow = float(np.clip(self.follow + 0.1 * pull / total**0.5, -2, 2))

    def summary(self, p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The inputs of the document score, one row per document."""
        sums = np.concatenate([[0.0], np.cumsum(p)])
        expected = np.maximum(sums[bounds[1:]] - sums[bounds[:-1]], 0)
        most = np.zeros(len(bounds) - 1)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            most[full] = np.maximum.reduceat(p, bounds[full])
        return np.stack([np.ones(len(most)), np.log1p(expected), most, np.log1p(100 * expected / np.maximum(np.diff(bounds), 1))], 1)

    def document_scores(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summary @ np.array(self.score), -30, 30)))


def _toxic_tokens(features: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Words of toxic documents with a feature that toxic documents have several times as often as others."""
    n = [max(1, int((labels == y).sum())) for y in (0, 1)]
    toxic = np.zeros(len(features), bool)
    for column in features.T:
        seen = np.unique(text.astype(np.int64) * BUCKETS + column)
        by = [np.bincount(seen[labels[seen // BUCKETS] == y] % BUCKETS, minlength=BUCKETS) for y in (0, 1)]
        lift = (by[1] / n[1]) / ((by[0] + 1) / n[0])
        toxic |= ((by[1] >= max(3, 0.02 * n[1])) & (lift > 4))[column]
    return toxic & (labels[text] == 1)


def _fit_scores(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.05 * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.clip(np.linalg.solve(bend, slope), -3, 3)
    return tuple(w.tolist())


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Tagger | None:
    """Fit the tagger on up to ``sample`` toxic and twice as many other documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; rows where either is null are not used, and a document with both
    labels counts as toxic.  None if either label is missing.
    """
    labels = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["toxic"].cast("int").alias("toxic")).dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect() if r.toxic in (0, 1)}
    if len(known) < 2:
        return None
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    chosen = labels.where("toxic = 1").orderBy(*by_hash).limit(sample).union(labels.where("toxic = 0").orderBy(*by_hash).limit(2 * sample))
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id").orderBy(*by_hash).toArrow()
    y = rows.column("toxic").to_numpy().astype(np.int64)
    if not 0 < y.sum() < len(y):
        return None
    features, heads, text, n, done = [], [], [], 0, 0
    for block in text_blocks(rows.select(["text"]).combine_chunks().to_batches(), limit=_BLOCK):
        texts = block.column("text").to_pylist()
        words = Words(texts)
        features.append(_features(words))
        heads.append(_sentences(texts, words) + n)
        text.append(words.text + done)
        n, done = n + len(words.start), done + len(texts)
    features, heads, text = map(np.concatenate, (features, heads, text))
    tagger = Tagger(np.zeros(BUCKETS))
    tagger.learn(features, heads, _toxic_tokens(features, text, y))
    summary = tagger.summary(tagger.marginals(features, heads)[0], np.searchsorted(text, np.arange(len(y) + 1)))
    # Both labels count as often as they occur in all the labels.
    share = np.array([known[k] / max(1, (y == k).sum()) for k in (0, 1)])
    tagger.score = _fit_scores(summary, y, share[y] / share[y].mean())
    tagger.weights = tagger.weights.astype(np.float32)
    return tagger


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and toxic ``spans`` (start and end in code points) of every whole text.

    ``labels`` (``doc_id``, ``toxic``) are learnt from and never looked up in scoring.  Without labels
    of both kinds every score is 0.  Null texts count as empty; texts without words have the
    score of no evidence.  Repeated rows stay.
    """
    tagger = train(docs, labels)
    rows = id_and_text(docs)
    if tagger is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"), F.from_json(F.lit("[]"), "array<struct<start:int,end:int>>").alias("spans"))
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = model.value
        for block in text_blocks(batches, limit=_BLOCK):
            texts = block.column("text").to_numpy(zero_copy_only=False).tolist()
            words = Words(texts)
            p, _ = tagger.marginals(_features(words), _sentences(texts, words))
            toxic = np.flatnonzero(p >= TOXIC_WORD)
            begin = words.text_starts[words.text[toxic]]
            spans = pa.StructArray.from_arrays([pa.array((x[toxic] - begin).astype(np.int32)) for x in (words.start, words.end)], fields=list(span))
            bounds = np.searchsorted(toxic, words.bounds).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(tagger.document_scores(tagger.summary(p, words.bounds))), pa.ListArray.from_arrays(pa.array(bounds), spans)], ["doc_id", "score", "spans"])

    return rows.mapInArrow(score, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns.

    Rows are judged one by one by their column ``text``, so repeated or missing ids do not matter.
    """
    tagger = train(docs, labels)
    if tagger is None:
        return docs
    model, place = docs.sparkSession.sparkContext.broadcast(tagger), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = model.value
        for batch in batches:
            named = batch.rename_columns([str(i) for i in range(batch.num_columns)])
            for block in text_blocks([named], str(place), _BLOCK):
                texts = [t or "" for t in block.column(place).to_numpy(zero_copy_only=False).tolist()]
                words = Words(texts)
                p, _ = tagger.marginals(_features(words), _sentences(texts, words))
                kept = block.filter(pa.array(tagger.document_scores(tagger.summary(p, words.bounds)) < limit))
                yield kept.rename_columns(batch.schema.names)

    return docs.mapInArrow(clean, docs.schema)
