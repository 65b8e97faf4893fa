"""Pack documents into few training sequences of a fixed length: linear grouping, then best fit.

Pieces are sorted by length, longest first.  The large ones are cut into groups of equal
cardinality and rounded up to their group's longest, which leaves few sizes; configurations of
these sizes that fill a sequence best are chosen and repeated as often as the counts allow.  Then
the actual pieces take their places, and small pieces go, best fit, into the room that is left.

All planning works on the number of pieces per length, at most one count per token length, so it
is the same small job on the driver for any number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.arrays import text_blocks
from marquee.llm.tables import id_and_text, run_folder, stored
from marquee.llm.tokenizing import STEP_BYTES, library_encoder

#: Sizes that large pieces are rounded to.
GROUPS = 512
#: Pieces up to this part of a sequence are small; each part is tried and the shortest plan wins.
SMALL = (1 / 16, 1 / 8, 1 / 4, 1 / 2)


@dataclass
class Plan:
    """Which sequence the piece at each place of the descending length order goes to.

    Places ``starts[i]`` up to the next start take the sequences from ``sequences[i]`` on, one each.
    """

    count: int = 0
    _spans: list[tuple[int, int]] = field(default_factory=list)

    def put(self, place: int, sequence: int) -> None:
        self._spans.append((place, sequence))

    def sequence_of(self, places: np.ndarray) -> np.ndarray:
        starts, sequences = np.array(sorted(self._spans), np.int64).reshape(-1, 2).T
        i = np.searchsorted(starts, places, "right") - 1
        return sequences[i] + places - starts[i]


def _fullest(room: int, sizes: list[int]) -> list[int]:
    """Indexes of the fewest sizes whose sum comes closest to ``room`` without passing it."""
    mask = (1 << room + 1) - 1
    reach = [1]
    best, depth = 0, 0
    while True:
        more = 0
        for s in sizes:
            more |= reach[-1] << s
        more &= mask
        if not more:
            break
        reach.append(more)
        if more.bit_length() - 1 > best:
            best, depth = more.bit_length() - 1, len(reach) - 1
        if best == room:
            break
    chosen = []
    while depth:
        depth -= 1
        i = next(i for i, s in enumerate(sizes) if s <= best and reach[depth] >> best - s & 1)
        chosen.append(i)
        best -= sizes[i]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS, small: float = 1 / 8) -> Plan:
    """The plan for ``counts`` pieces per length."""
    lengths = sorted(counts, reverse=True)
    ends = np.cumsum([counts[x] for x in lengths])
    plan = Plan()
    full = counts.get(capacity, 0)
    if full:
        plan.put(0, 0)
        plan.count = full
    n_large = sum(n for x, n in counts.items() if x > capacity * small)
    # Groups of equal cardinality: next free place, places left and rounded size of each.
    step = max(1, -(-(n_large - full) // groups))
    free = list(range(full, n_large, step))
    left = [min(step, n_large - f) for f in free]
    size = [lengths[int(np.searchsorted(ends, f, "right"))] for f in free]
    # Room left in ranges of sequences: room -> [(first sequence, how many)].
    rooms: dict[int, list[tuple[int, int]]] = {}
    for g in range(len(free)):
        while left[g]:
            able = [i for i in range(g, len(free)) if left[i] and size[i] <= capacity - size[g]]
            wanted = [g]
            for i in _fullest(capacity - size[g], [size[i] for i in able]):
                if wanted.count(able[i]) < left[able[i]]:
                    wanted.append(able[i])
            times = min(left[i] // wanted.count(i) for i in wanted)
            cuts = {0, times}
            for i in wanted:
                plan.put(free[i], plan.count)
                cuts.update(int(e) - free[i] for e in ends if 0 < e - free[i] < times)
                free[i], left[i] = free[i] + times, left[i] - times
            # Between cuts every place holds pieces of one actual length.
            firsts = [free[i] - times * (1 + wanted[k + 1 :].count(i)) for k, i in enumerate(wanted)]
            for a, b in zip(sorted(cuts), sorted(cuts)[1:]):
                held = sum(lengths[int(np.searchsorted(ends, f + a, "right"))] for f in firsts)
                rooms.setdefault(capacity - held, []).append((plan.count + a, b - a))
            plan.count += times
    place = n_large
    for length in (x for x in lengths if x <= capacity * small):
        left_over = counts[length]
        while left_over:
            room = min((r for r, runs in rooms.items() if r >= length and runs), default=None)
            if room is None:
                # New sequences, each for as many of these pieces as fit.
                new = -(-left_over // (capacity // length))
                rooms.setdefault(capacity, []).append((plan.count, new))
                plan.count += new
                continue
            first, n = rooms[room].pop()
            used = min(n, left_over)
            plan.put(place, first)
            rooms.setdefault(room - length, []).append((first, used))
            if used < n:
                rooms[room].append((first + used, n - used))
            place, left_over = place + used, left_over - used
    return plan


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every whole text: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and ``part`` and ``turn``, which number the pieces of a length within one task.

    A text's ids end with ``end_id``.  Only texts of more than ``capacity`` ids are cut; the first piece takes what full pieces leave.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = library_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for block in text_blocks(batches, limit=STEP_BYTES):
            ids, counts = encoder.encode(block.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (counts - (pieces - 1) * capacity)[row]
            start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
            length = np.where(piece == 0, head, capacity)
            begin = (np.cumsum(counts) - counts)[row] + start
            data = memoryview(ids).cast("B")
            crc = [zlib.crc32(data[4 * b : 4 * e]) for b, e in zip(begin.tolist(), (begin + length).tolist())]
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            turn = np.empty(len(row), np.int64)
            turn[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (start, length)), pa.array(crc, pa.int64()), pa.array(np.full(len(row), part, np.int32)), pa.array(turn)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "turn"],
            )

    return id_and_text(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, turn long")


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset`` (its place there, without gaps).  Null and empty texts are the end id alone;
    repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    # Written once: the numbering within tasks must be the same for counting and for placing.
    pieces = stored(cut_pieces(docs, tokenizer, end_id, capacity), run_folder(spark, "packing"))
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most one row per length.
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = min((plan_sequences(counts, capacity, small=s) for s in SMALL), key=lambda p: p.count)
    longer, place = {}, 0
    for length in sorted(counts, reverse=True):
        longer[length], place = place, place + counts[length]
    first = np.array([longer.get(x, 0) for x in range(capacity + 1)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn, before, length = (batch.column(c).to_numpy() for c in ("turn", "before", "length"))
            sequence = plan.sequence_of(first[length] + before + turn)
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence)], [*kept.schema.names, "sequence_id"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "part"]).mapInArrow(assign, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long")
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0)))
