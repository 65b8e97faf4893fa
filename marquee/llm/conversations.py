"""Repair the structure of conversations at the least cost, with tables for whole blocks of turns.

A sound conversation has an optional system turn, then user and assistant turns in alternation, and ends with
the assistant.  Turns may be kept, given another role, deleted or inserted.  What a turn allows depends only on
its symbol (its role's initial and its fault), so the cheapest way to finish from every state is a
small vector of costs.  Only few such vectors occur once their least cost is taken off.  Tables hold, for each of them and each block
of ``BLOCK`` symbols, the vector in front of the block (the method of the Four Russians): a
conversation is worked through from its end by one lookup per block, and then traced from its start, where each
block's inner vectors are worked out again from the block's end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.arrays import text_blocks
from marquee.llm.tables import run_folder, stored

ROLES = ("system", "user", "assistant")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Symbols that one lookup covers.
BLOCK = 4

#: States: nothing yet, after system, after user, after assistant; and where a role leads from each.
_NEXT = ((1, 2, None), (None, 2, None), (None, None, 3), (None, 2, None))
_DONE = (0, 2 * INSERT, INSERT, 0)
#: Symbols: 0 has to be deleted; then two for each role (sound, truncated), with one more role for all others.
SYMBOLS = 1 + 2 * (len(ROLES) + 1)

TURN = "conv_id long, place long, edit string, role string, text string"
FOUND = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _moves(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state for a turn met in ``state``."""
    yield "D", DELETE, state
    if symbol:
        role, cut = divmod(symbol - 1, 2)
        for to, after in enumerate(_NEXT[state]):
            if after is not None and to == role:
                yield "K", cut * TRUNCATED, after
            elif after is not None and to:
                yield "R", REROLE + cut * TRUNCATED, after


def _inserted(state: int) -> int:
    """The state after the one turn that can be inserted."""
    return 3 if state == 2 else 2


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to finish from each state in front of a turn, given those behind it."""
    costs = [min(cost + after[to] for _, cost, to in _moves(symbol, s)) for s in range(len(_NEXT))]
    for _ in costs:
        costs = [min(c, INSERT + costs[_inserted(s)]) for s, c in enumerate(costs)]
    return tuple(costs)


class Repairs:
    """The tables, and cheapest repairs by them."""

    def __init__(self) -> None:
        self.vectors, number, steps = [_DONE], {_DONE: 0}, []
        for vector in self.vectors:  # grows until no new vector turns up
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                row.append((number[normal], least))
            steps.append(row)
        one = np.array(steps, np.int32)
        to, cost = one[..., 0], one[..., 1]
        for _ in range(BLOCK - 1):  # a symbol in front of each block so far
            to, cost = one[to, :, 0], cost[..., None] + one[to, :, 1]
            # The new symbol is the first of its block, which is its highest digit.
            to, cost = (np.moveaxis(x, 2, 1).reshape(len(one), -1) for x in (to, cost))
        self._steps, self._to, self._cost = steps, to.tolist(), cost.tolist()
        self.expand = lru_cache(1 << 16)(self._expand)

    def _expand(self, block: tuple[int, ...], behind: int, states: frozenset[int]) -> tuple[str, frozenset[int]]:
        """The edits of a block from any of ``states``, first in ASCII order, and the states they lead to."""
        inner = [behind]
        for symbol in reversed(block):
            inner.append(self._steps[inner[-1]][symbol][0])
        edits = ""
        for i, symbol in enumerate(block):
            after, least = self.vectors[inner[-2 - i]], self._steps[inner[-2 - i]][symbol][1]
            here = [c + least for c in self.vectors[inner[-1 - i]]]
            while True:
                options = [(edit, to) for s in states for edit, cost, to in _moves(symbol, s) if cost + after[to] == here[s]]
                options += [("I", _inserted(s)) for s in states if INSERT + here[_inserted(s)] == here[s]]
                edit = min(options)[0]
                edits, states = edits + edit, frozenset(to for e, to in options if e == edit)
                if edit != "I":
                    break
        return edits, states

    def cheapest(self, symbols: bytes) -> tuple[int, str]:
        """The least cost to repair a conversation and its edits (K, R, D, I), the first in ASCII order of equally cheap ones."""
        first = len(symbols) % BLOCK
        digits = np.frombuffer(symbols, np.uint8)[first:].reshape(-1, BLOCK).astype(np.int64)
        at, total, behind = 0, 0, []
        for block in (digits @ (SYMBOLS ** np.arange(BLOCK - 1, -1, -1)))[::-1].tolist():
            behind.append(at)
            total += self._cost[at][block]
            at = self._to[at][block]
        head = at
        for symbol in reversed(symbols[:first]):
            at, cost = self._steps[at][symbol]
            total += cost
        total += self.vectors[at][0]
        edits, states = self.expand(tuple(symbols[:first]), head, frozenset([0]))
        parts = [edits]
        for i, after in enumerate(reversed(behind)):
            edits, states = self.expand(tuple(symbols[first + i * BLOCK : first + (i + 1) * BLOCK]), after, states)
            parts.append(edits)
        return total, "".join(parts) + "I" * (min(_DONE[s] for s in states) // INSERT)


#: What puts turns in order.  Two hashes and the first characters stand for the text, so that faults are found without whole texts.
ORDER = ["conv_id", "turn", "role", "head", "hash1", "hash2"]


def _turns(rows: DataFrame) -> DataFrame:
    """``ORDER`` and ``text``, nulls as one space."""
    turns = rows.select(
        rows["conv_id"].cast("long").alias("conv_id"), rows["turn"].cast("long").alias("turn"),
        *(F.coalesce(rows[c].cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    return turns.withColumns({"head": F.substring("text", 1, 40), "hash1": F.xxhash64(F.lit(1), "text"), "hash2": F.xxhash64(F.lit(2), "text")})


def _cheapest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and edits of each conversation, whose turns come in order."""
    repairs = Repairs()
    legal = {"su", "ua", "au"}
    found: list[tuple] = []
    now, symbols, faults = None, bytearray(), [0] * 4
    first = last = before = None
    turns = illegal = 0

    def end() -> None:
        if symbols:
            gaps = last - first + 1 - turns if turns else 0
            found.append((now, gaps, *faults[1:], illegal, *repairs.cheapest(bytes(symbols))))

    def batch() -> pa.RecordBatch:
        names = [c.split()[0] for c in FOUND.split(", ")]
        columns = list(zip(*found)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, columns)], names)

    for rows in batches:
        for conv_id, turn, initial, symbol, fault in zip(*(c.to_pylist() for c in rows.columns)):
            if conv_id != now or not symbols:
                end()
                now, symbols, faults = conv_id, bytearray(), [0] * 4
                first = last = before = None
                turns = illegal = 0
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            illegal += before is not None and before + initial not in legal
            before = initial
            faults[fault] += 1
            symbols.append(symbol)
        yield batch()
        found.clear()
    end()
    yield batch()


def find_repairs(rows: DataFrame) -> DataFrame:
    """For each conversation its faults, and the cheapest edits that repair it.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as one space.  Turns are in the order
    of ``turn`` (null first), then role and text.  A turn's first fault counts: ``blank``, ``duplicate`` (role and text
    of an earlier turn) or ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).  ``gaps`` counts missing
    turn numbers, ``illegal`` neighbours whose roles can't follow one another.  ``audit`` has one letter per
    edit, in order: kept, given another role (R), deleted or inserted.  Rows without a ``conv_id`` are one
    conversation.  A task holds one byte per turn of the conversation that it is at, and no texts.
    """
    bare = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    marks = _turns(rows).select(*ORDER, (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("cut")).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "hash1", "hash2").orderBy("turn")
    marks = marks.withColumn("again", F.row_number().over(earlier) > 1).sortWithinPartitions(*ORDER, "again")
    initial = F.substring("role", 1, 1)
    fault = F.when(F.col("blank"), 1).when(F.col("again"), 2).when(F.col("cut"), 3).otherwise(0)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    symbol = F.when(fault.isin(1, 2), 0).otherwise(1 + 2 * role + (fault == 3).cast("int"))
    return marks.select("conv_id", "turn", initial.alias("initial"), symbol.alias("symbol"), fault.alias("fault")).mapInArrow(_cheapest, FOUND)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of conversations whose edits come before their turns."""
    names = [c.split()[0] for c in TURN.split(", ")]
    rows: list[tuple] = []
    now, edits, at, place, user = None, "", 0, 0, True

    def add(edit: str, role: str | None, text: str) -> None:
        nonlocal place, user
        role = role or ("user" if user else "assistant")
        rows.append((now, place, edit, role, text))
        place, user = place + 1, role[:1] != "u"

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            add("I", None, "")
            at += 1

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n in ("conv_id", "place") else pa.string()) for n, c in zip(names, columns)], names)

    for block in text_blocks(batches):
        for conv_id, audit, role, text in zip(*(block.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                insert()  # what the conversation before this one still lacks at its end
                now, edits, at, place, user = conv_id, audit, 0, 0, True
                continue
            insert()
            if edits[at] != "D":
                add(edits[at], role if edits[at] == "K" else None, text)
            at += 1
        yield batch()
        rows.clear()
    insert()
    yield batch()


def apply_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` (from 0), ``edit`` (K, R or I), ``role`` and ``text``.

    ``repairs`` comes from :func:`find_repairs` over the same ``rows``.  Each conversation's turns come together and in
    order; they pass through one task, but are never held there.
    """
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    heads = repairs.select("conv_id", "audit")
    together = turns.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    return together.sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:]).select("conv_id", "audit", "role", "text").mapInArrow(_edited, TURN)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None

    def batch(found: list[tuple]) -> pa.RecordBatch:
        ids, digests = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    for rows in batches:
        found = []
        for conv_id, place, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if not place:
                if digest:
                    found.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        yield batch(found)
    yield batch([(now, digest.hexdigest())] if digest else [])


def repair_digests(rows: DataFrame) -> DataFrame:
    """What :func:`find_repairs` returns, and ``repaired_sha256``, the digest of the repaired turns (``role:text``, one per line)."""
    repairs = stored(find_repairs(rows), run_folder(rows.sparkSession, "repairs"))
    digests = apply_repairs(rows, repairs).mapInArrow(_digests, "conv_id long, sha256 string").withColumnRenamed("conv_id", "repaired_id")
    found = repairs.join(digests, F.expr("conv_id <=> repaired_id"), "left")
    return found.select(*repairs.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
