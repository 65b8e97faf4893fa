"""Near-duplicate documents: consistent weighted sampling over weighted word shingles.

Documents are bags of five-word shingles, weighted by how often they occur in the document and a
little by how rare they are in the corpus.  Improved consistent weighted sampling draws, for each
of a few random sequences, one shingle per document such that two documents draw the same one with
the probability of their weighted Jaccard similarity.  Documents that agree on a band of samples are compared, and those
that are similar enough are linked: first all of a band with a few common members, then every two that are still in
different classes.

Texts are compared by their word pairs.  A changed word takes five of the longer shingles with it, so that a text with one
changed word in thirty would no longer count as a copy; it takes two pairs.

A passage that many documents share puts strangers into one band, and near copies among them still have to meet.  So
documents that consist of common shingles to a good part are also sampled from their other shingles alone; there,
each single sample is a band of its own.

The rarity weight is kept small on purpose.  Within a large group of near copies the shared
shingles are frequent and the edits are rare; with the usual weights the edits would outweigh the
text, and the largest groups would be missed first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import Words, mix, text_blocks
from marquee.llm.tables import id_and_text, run_folder, stored

SHINGLE_WORDS = 5
#: Words in the shingles that texts are compared by.
COMPARED_WORDS = 2
SIMILARITY = 0.8
BANDS = 10
ROWS = 3
#: A second, longer band tells documents apart that share only a frequent passage.
LONG_ROWS = 5
#: Counters that document frequencies are kept in; shingles are dealt to them by hash.
COUNTERS = 1 << 17
#: From this share of all documents on, and this number of them, a shingle is common; rarer ones all weigh the same.
COMMON, COMMON_DOCUMENTS = 0.01, 8
#: How much a shingle of rarity 1/e weighs more than one that is everywhere.
RARITY_WEIGHT = 0.02
#: Samples of the shingles that are not common, for documents whose common ones have this share of the weight.
OWN_SAMPLES, CROWDED = 30, 1 / 3
#: Members of each band that all others are compared with first.
FAVOURITES = 4
#: Documents compared with one copy of a text before another task takes over.
COMPARED_TOGETHER = 500
#: Documents and characters of a part of a band; every two parts are compared in a task of their own.
PART_DOCUMENTS, PART_CHARACTERS = 2000, 8_000_000
#: Columns of the table that tells which documents of two parts can be similar.
PART_COLUMNS = 4096

_ID_BITS = np.uint64(20)  # of a shingle's hash these give way to the document's number in a block
_FACTORS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_BLOCK = 600_000


def _gamma_quantiles(n: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution."""
    x = np.linspace(1e-6, 30, 300_000)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles(4096)
_LOG_GAMMA = np.log(_GAMMA)


def shingle_counts(texts: list[str], length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in ascending order, their counts, where each text's begin, and a hash of each whole word sequence.

    A text of fewer words is one shingle; a text without words is one shingle made of its characters.
    """
    words = Words(texts)
    hashes = words.hash()
    n, first, last = len(hashes), words.bounds[:-1], words.bounds[1:]
    sums = np.zeros(n, np.uint64)
    place = np.arange(n)
    end = np.repeat(last, last - first)
    for k in range(length):
        inside = place + k < end
        sums[inside] += hashes[place[inside] + k] * _FACTORS[k]
    whole = (place + length <= end) | (place == np.repeat(first, last - first))
    kept = np.flatnonzero(whole)
    text, shingle = words.text[kept], mix(sums[kept])
    bare = np.flatnonzero(first == last)
    if len(bare):
        own = [int.from_bytes(hashlib.blake2b(texts[i].encode(), digest_size=8).digest(), "little") for i in bare.tolist()]
        text, shingle = np.append(text, bare), np.append(shingle, np.array(own, np.uint64))
    key = text.astype(np.uint64) << (np.uint64(64) - _ID_BITS) | shingle >> _ID_BITS
    key, counts = np.unique(key, return_counts=True)
    starts = np.searchsorted(key, np.arange(len(texts), dtype=np.uint64) << (np.uint64(64) - _ID_BITS))
    # The sum of words mixed with their places identifies the sequence.
    order = np.zeros((len(texts), 2), np.uint64)
    for i in range(2):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + (place - np.repeat(first, last - first)).astype(np.uint64) * _FACTORS[100 + i]))])
        order[:, i] = total[last] - total[first]
    order[bare] = key[starts[bare]][:, None]
    return key & ((np.uint64(1) << (np.uint64(64) - _ID_BITS)) - np.uint64(1)), counts, starts, order


def _bags(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first three results of :func:`shingle_counts`, with the memory for one block of texts at a time."""
    block = np.cumsum([len(t) for t in texts]) // _BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    found = [shingle_counts(texts[a:b], length)[:3] for a, b in zip(cuts, cuts[1:])]
    before = np.cumsum([0, *(len(shingles) for shingles, _, _ in found)])
    return (*(np.concatenate([f[i] for f in found]) for i in range(2)), np.concatenate([starts + n for (_, _, starts), n in zip(found, before)]))


class Weights:
    """Log weights of shingles: their count in the document times a rarity between 1 and 1 + ``RARITY_WEIGHT`` * ln(1 / ``COMMON``)."""

    def __init__(self, counters: np.ndarray, documents: int):
        share = np.clip(counters / max(documents, 1), COMMON, 1)
        self._rarity = np.log1p(-RARITY_WEIGHT * np.log(share)).astype(np.float32)
        self._common = counters >= max(COMMON * documents, COMMON_DOCUMENTS)

    def log(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.log(counts).astype(np.float32) + self._rarity[shingles % np.uint64(COUNTERS)]

    def common(self, shingles: np.ndarray) -> np.ndarray:
        return self._common[shingles % np.uint64(COUNTERS)]


def weighted_samples(shingles: np.ndarray, log_weights: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent samples for each document (row): hashes of the drawn shingle and its weight level."""
    drawn = np.empty((len(starts), n), np.uint64)
    text = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(shingles)))
    for k in range(n):
        x = shingles * _FACTORS[k]
        x ^= x >> np.uint64(31)
        x *= _FACTORS[n + k]
        r = _GAMMA[x >> np.uint64(52)]
        shift = (x & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24)
        level = np.floor(log_weights / r + shift)
        cost = _LOG_GAMMA[x >> np.uint64(40) & np.uint64(4095)] - r * (level - shift + np.float32(1))
        least = np.flatnonzero(cost == np.minimum.reduceat(cost, starts)[text])
        first = least[np.searchsorted(text[least], np.arange(len(starts)))]
        drawn[:, k] = mix(shingles[first] + level[first].astype(np.int64).astype(np.uint64) * _FACTORS[200])
    return drawn


def _bands(samples: np.ndarray) -> np.ndarray:
    """Two keys for each band, of ``ROWS`` and of ``LONG_ROWS`` samples."""
    keys = []
    for band in range(BANDS):
        key = np.full(len(samples), band, np.uint64)
        for k in range(LONG_ROWS):
            key = mix(key * _FACTORS[250] + samples[:, (band * ROWS + k) % samples.shape[1]])
            if k + 1 in (ROWS, LONG_ROWS):
                keys.append(key)
    return np.stack(keys, 1).astype(np.int64)


def _own_keys(shingles: np.ndarray, log_weights: np.ndarray, starts: np.ndarray, common: np.ndarray) -> list[np.ndarray]:
    """Keys from the shingles that are not common, for the documents that need them; none for the others."""
    text = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(shingles)))
    weight = np.exp(log_weights)
    crowded = np.bincount(text, weight * common, len(starts)) >= CROWDED * np.bincount(text, weight, len(starts))
    own = np.flatnonzero(~common & crowded[text])
    found = [np.zeros(0, np.int64)] * len(starts)
    if len(own):
        some, first = np.unique(text[own], return_index=True)
        samples = weighted_samples(shingles[own], log_weights[own], first, OWN_SAMPLES)
        keys = mix(samples + np.arange(1, OWN_SAMPLES + 1, dtype=np.uint64) * _FACTORS[201]).astype(np.int64)
        for i, k in zip(some.tolist(), keys):
            found[i] = k
    return found


def document_frequencies(texts: DataFrame) -> Weights:
    """Count in how many documents each shingle is, over all of them, in ``COUNTERS`` counters.

    Every task fills one table of this size, and tables are summed until one is left, so neither the number
    of tasks nor that of documents changes what the driver receives.  A counter holds a little more than the
    documents of one common shingle: those of all rare ones that share it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, documents = np.zeros(COUNTERS, np.int64), 0
        for block in text_blocks(batches, limit=_BLOCK):
            documents += len(block)
            shingles = shingle_counts(block.column("text").to_numpy(zero_copy_only=False).tolist())[0]
            counters += np.bincount(shingles % np.uint64(COUNTERS), minlength=COUNTERS)
        if documents:
            yield pa.RecordBatch.from_pydict({"documents": [documents], "counters": [counters.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, documents = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            documents += sum(batch.column("documents").to_pylist())
            for table in batch.column("counters"):
                counters += np.frombuffer(table.as_buffer(), np.int64)
        if documents:
            yield pa.RecordBatch.from_pydict({"documents": [documents], "counters": [counters.tobytes()]})

    schema = "documents long, counters binary"
    tables = texts.select("text").mapInArrow(count, schema)
    for n in (int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1):
        tables = tables.repartition(n).mapInArrow(add, schema)
    row = tables.first()
    return Weights(np.frombuffer(row.counters, np.int64), row.documents) if row else Weights(np.zeros(COUNTERS, np.int64), 0)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two documents, each ascending shingles and their counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64)
    return float(both / (a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - both))


def similar_across(ids: list[int], texts: list[str], classes: np.ndarray, parts: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that join all ``classes`` with similar texts in them; ``parts`` has one value, or two if only texts of different parts count.

    The square roots of the counts of shared shingles give a bound that no similarity exceeds, for all pairs in one
    product.  Pairs that can reach the threshold are compared, unless links found so far have joined their classes.
    """
    shingles, counts, starts = _bags(texts, COMPARED_WORDS)
    ends = np.append(starts[1:], len(shingles))
    total = np.add.reduceat(counts, starts).astype(np.float32)
    _, column, found_in = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = found_in > 1
    width = min(PART_COLUMNS, max(1, int(shared.sum())))
    place = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    del column, found_in
    table = np.empty((len(texts), width), np.float32)
    for first in range(0, len(texts), 256):
        some = slice(starts[first], ends[min(first + 256, len(texts)) - 1])
        text = np.repeat(np.arange(len(ends[first : first + 256])), (ends - starts)[first : first + 256])
        inside = place[some] >= 0
        sums = np.bincount(text[inside] * width + place[some][inside] % width, counts[some][inside], len(table[first : first + 256]) * width)
        table[first : first + 256] = np.sqrt(sums).reshape(-1, width)
    del place
    _, classes = np.unique(classes, return_inverse=True)
    across, links = parts.min() != parts.max(), []
    joined = list(range(len(texts)))

    def top(c: int) -> int:
        while joined[c] != c:
            joined[c] = c = joined[joined[c]]
        return c

    for first in range(0, len(texts), 256):
        rows = slice(first, first + 256)
        possible = table[rows] @ table.T * (1 + threshold) >= (total[rows, None] + total) * (threshold - 1e-4)
        possible &= classes[rows, None] != classes
        if across:
            possible &= parts[rows, None] < parts
        for i, j in zip(*(x.tolist() for x in np.nonzero(possible))):
            i += first
            a, b = top(classes[i]), top(classes[j])
            if a != b and similarity(*((shingles[starts[k] : ends[k]], counts[starts[k] : ends[k]]) for k in (i, j))) >= threshold:
                joined[a] = b
                links.append((ids[i], ids[j]))
    return links


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group of equal ``keys``, which arrive one after another."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys], 1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            key = tuple(values[start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to by any path, for every node of ``links`` (``a``, ``b``).

    Alternates between hanging each node's larger neighbours, then its smaller ones, under its
    smallest neighbour until nothing changes.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, turn = None, 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = stored(links.select("l.*").where("a > b").distinct(), f"{folder}/links-{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = now, turn + 1


def find_near_copies(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``kept`` and ``text_hash`` (``xxhash64`` of the text).

    Documents linked by similarities of ``threshold`` or more, directly or through others, form a
    class, named by its smallest ``doc_id``, which is the one to keep.  Case, punctuation and white
    space do not count.  Null texts count as empty; texts without words are alike only if equal.
    Rows without a ``doc_id``, or with one that several texts share, are in no class with others and are kept.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-dedup")
    texts = id_and_text(docs)
    weights = document_frequencies(texts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=_BLOCK):
            shingles, counts, starts, order = shingle_counts(block.column("text").to_numpy(zero_copy_only=False).tolist())
            log_weights = weights.log(shingles, counts)
            bands = _bands(weighted_samples(shingles, log_weights, starts, BANDS * ROWS))
            keys = [k for pair in zip(bands, _own_keys(shingles, log_weights, starts, weights.common(shingles))) for k in pair]
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)[::2]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))
            same = (pa.array(order[:, i].astype(np.int64)) for i in range(2))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("text_hash"), block.column("size"), *same, lists], ["doc_id", "text_hash", "size", "same1", "same2", "bands"])

    named = texts.where("doc_id is not null").withColumns({"text_hash": F.xxhash64("text"), "size": F.length("text").cast("long")})
    signed = stored(named.mapInArrow(sign, "doc_id long, text_hash long, size long, same1 long, same2 long, bands array<long>"), f"{folder}/signed")
    # Texts that share a doc_id can't be told apart as documents.
    shared = stored(signed.groupBy("doc_id").agg((F.min("text_hash") < F.max("text_hash")).alias("shared")).where("shared").select("doc_id"), f"{folder}/shared")
    alone = signed.join(shared, "doc_id", "left_anti")
    # Copies with the same words count once, under their smallest id.
    leads = stored(alone.groupBy("same1", "same2").agg(F.min("doc_id").alias("lead"), F.min_by("bands", "doc_id").alias("bands"), F.count("*").alias("copies"), F.min_by("size", "doc_id").alias("size")), f"{folder}/leads")

    # In each band every member is compared with a few of them, the same favourites as far as possible.  The text with most
    # copies comes first: it is often the original, which edited copies resemble more than each other.
    favourite = lambda seed: F.min_by("doc_id", F.struct(-F.col("copies") if seed == 0 else F.lit(0), F.xxhash64("doc_id", F.lit(seed))))
    members = leads.select(F.col("lead").alias("doc_id"), "copies", "size", F.posexplode("bands").alias("place", "key"))
    groups = members.groupBy("key").agg(F.count("*").alias("n"), F.array_distinct(F.array(*map(favourite, range(FAVOURITES)))).alias("centres"), F.min("place").alias("place")).where("n > 1")
    groups = stored(groups, f"{folder}/groups")
    pairs = members.join(groups, "key").select("doc_id", F.explode("centres").alias("centre")).where("doc_id != centre")
    pairs = stored(pairs.distinct(), f"{folder}/pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, None
        for block in text_blocks(batches, limit=_BLOCK):
            shingles, counts, starts, _ = shingle_counts(block.column("text").to_numpy(zero_copy_only=False).tolist(), COMPARED_WORDS)
            ends = np.append(starts[1:], len(shingles))
            linked = []
            for i, (doc_id, to, member) in enumerate(zip(*(block.column(c).to_pylist() for c in ("doc_id", "centre", "member")))):
                bag = shingles[starts[i] : ends[i]], counts[starts[i] : ends[i]]
                if not member:
                    centre, own = to, bag
                elif centre == to and similarity(own, bag) >= threshold:
                    linked.append((doc_id, to))
            a, b = zip(*linked) if linked else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # A centre with many members is copied, so that no task has to compare all of them.
    copies = pairs.groupBy("centre").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).cast("int").alias("copies"))
    wanted = pairs.join(copies, "centre").select("doc_id", "centre", F.pmod(F.xxhash64("doc_id"), "copies").cast("int").alias("copy"), F.lit(True).alias("member"))
    wanted = wanted.union(copies.select(F.col("centre").alias("doc_id"), "centre", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), F.lit(False).alias("member")))
    # Always a merge join: the pairs grow with the corpus and are never broadcast.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    together = texts.join(wanted.hint("merge"), "doc_id").repartition(n, "centre", "copy").sortWithinPartitions("centre", "copy", "member")
    links = stored(together.mapInArrow(compare, "a long, b long"), f"{folder}/links")

    # Then every two members that are in different classes still.  A longer band's members are all in the shorter one's group.
    roots = components(links, f"{folder}/first")
    left = groups.where(f"n > size(centres) + 1 and (place >= {2 * BANDS} or place % 2 = 0)").select("key")
    placed = members.join(left, "key").join(roots, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", "size", F.coalesce("root", "doc_id").alias("class"))
    placed = stored(placed, f"{folder}/placed")
    parts = F.ceil(F.greatest(F.count("*") / PART_DOCUMENTS, F.sum("size") / PART_CHARACTERS)).cast("int")
    open_groups = placed.groupBy("key").agg(parts.alias("parts"), F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    dealt = placed.join(open_groups, "key").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    dealt = dealt.select("key", "doc_id", "class", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "class")

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["key", "low", "high"]):
            part, low, high = (group.column(c).to_numpy() for c in ("part", "low", "high"))
            if low[0] == high[0] or part.min() != part.max():
                linked = similar_across(group.column("doc_id").to_pylist(), group.column("text").to_pylist(), group.column("class").to_numpy(), part, threshold)
                a, b = zip(*linked) if linked else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        pa.default_memory_pool().release_unused()

    dealt = texts.join(dealt.hint("merge"), "doc_id").repartition(n, "key", "low", "high").sortWithinPartitions("key", "low", "high")
    links = links.union(stored(dealt.mapInArrow(compare_all, "a long, b long"), f"{folder}/more-links"))

    roots = components(links, folder)
    classes = leads.join(roots, leads["lead"] == roots["node"], "left").select("same1", "same2", F.coalesce("root", "lead").alias("class_id"))
    found = alone.join(classes, ["same1", "same2"]).select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"), "text_hash")
    single = signed.join(shared, "doc_id").select("doc_id", "text_hash").union(texts.where("doc_id is null").select("doc_id", F.xxhash64("text")))
    return found.unionByName(single.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"), "text_hash"))
