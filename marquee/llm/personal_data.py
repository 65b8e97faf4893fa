"""Find personal data: a semi-Markov conditional random field over whole spans.

Text with digits or an at-sign is cut into fields and a field into tokens.  Every run of a few tokens may be an
e-mail address, an IP address, a card number or a phone number; a linear model scores it as a
whole (digits, grouping, checksum, the word before it), and dynamic programming chooses the
boundaries and kinds together.  The model is trained on made-up fields from a fixed list of
forms.  Spans that fit the exact rules of a kind are certain: they are always found.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, takewhile
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.arrays import text_blocks
from marquee.llm.tables import id_and_text

KINDS = ("email", "ip", "card", "phone")
#: Tokens in an entity at most.
LONGEST = 12

#: Characters in an e-mail address at most, by the standard.
ADDRESS = 254

_NUMBERS = re.compile(r"[+(0-9][0-9 ().+-]*")
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMERIC = re.compile(r"[+0-9][0-9 ().+-]*")
_RULES = (
    (1, re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")),
    (2, re.compile(r"[0-9](?:[ -]?[0-9])+")),
    (3, re.compile(r"\+[0-9][ ().0-9-]+[0-9]")),
)
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)
_CUE = re.compile(r"([^\W\d_]+)\W*$")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _fits(kind: int, value: str) -> bool:
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in value.split("."))
    digits = re.sub("[^0-9]", "", value)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def certain_spans(text: str) -> list[Span]:
    """Spans that fit the exact rules, leftmost first and without overlap within a kind."""
    found, free = [], 0
    if "@" in text:
        for m in _AT.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                free = m.end()
    for field in _NUMERIC.finditer(text):
        if field.end() - field.start() > 6:
            for kind, rule in _RULES:
                found += [(m.start(), kind, m.end()) for m in rule.finditer(text, field.start(), field.end()) if _fits(kind, m[0])]
    return sorted(found)


def _fields(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of what may hold an entity, in order: the surroundings of at-signs, and runs of digits and their signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        before, after = text[max(end, at - ADDRESS) : at], text[at : at + ADDRESS]
        start = at - (len(before.split()[-1]) if before and not before[-1].isspace() else 0)
        yield from (m.span() for m in _NUMBERS.finditer(text, end, start))
        end = at + len(after.split(None, 1)[0])
        yield start, end
        at = text.find("@", end)
    yield from (m.span() for m in _NUMBERS.finditer(text, end))


def _features(value: str, cue: str, joined: bool) -> list[str]:
    """What a whole segment looks like."""
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    signs = "".join(sorted(set(re.sub("[0-9A-Za-z]", "", value))))
    found = ["any", f"digits {len(digits)}", f"signs {signs}", f"cue {cue}", f"first {value[0] if not value[0].isalnum() else 'a' if value[0].isalpha() else 0}"]
    found.append("groups " + "-".join(str(len(g)) for g in groups[:6]))
    if joined:
        found.append("joined")
    if 14 <= len(digits) <= 19:
        found.append(f"luhn {luhn(digits)}")
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", value):
        found.append(f"octets {all(int(g) < 256 for g in groups)}")
    if re.fullmatch(r"[^@\s]+@[^@\s]+\.\w{2,}", value):
        found.append("address")
    return found


def _segments(field: str, cue: str) -> tuple[list[int], list[tuple[int, int, list[str]]]]:
    """Token boundaries of a field and its possible entities: first and last boundary and features."""
    bounds = [0, *(m.end() for m in _TOKEN.finditer(field))]
    found = []
    for i in range(len(bounds) - 1):
        if not (field[bounds[i]].isalnum() or field[bounds[i]] in "+("):
            continue
        for j in range(i + 1, min(i + LONGEST, len(bounds) - 1) + 1):
            value = field[bounds[i] : bounds[j]]
            if not value[-1].isalnum() or len(value) < 6 or not ("@" in value or sum(map(str.isdigit, value)) >= 4):
                continue
            joined = i > 0 and field[bounds[i] - 1] not in " (" or j < len(bounds) - 1 and field[bounds[j]] not in " ,;.)"
            found.append((i, j, _features(value, cue, joined)))
    return bounds, found


class SpanModel:
    """Weights of (feature, kind) pairs; tokens outside entities score 0."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, int], float] = defaultdict(float)

    def _scored(self, segments: list[tuple[int, int, list[str]]]) -> dict[int, list[tuple[int, int, float, list[str]]]]:
        by_end = defaultdict(list)
        for i, j, features in segments:
            for kind in range(len(KINDS)):
                by_end[j].append((i, kind, sum(self.weights.get((f, kind), 0.0) for f in features), features))
        return by_end

    def learn(self, examples: list[tuple[str, str, list[Span]]], rounds: int = 12, rate: float = 0.5, decay: float = 1e-3) -> None:
        """Maximise the likelihood of the marked entities (field, word before, spans) by gradient steps."""
        cut = [(*_segments(field, cue), {(s, e): k for s, k, e in spans}) for field, cue, spans in examples]
        squares: dict[tuple[str, int], float] = defaultdict(lambda: 1e-6)
        for _ in range(rounds):
            for bounds, segments, gold in cut:
                n, by_end = len(bounds), self._scored(segments)
                ahead = [1.0] + [0.0] * (n - 1)
                for j in range(1, n):
                    ahead[j] = ahead[j - 1] + sum(ahead[i] * exp(min(s, 30.0)) for i, _, s, _ in by_end[j])
                behind = [0.0] * (n - 1) + [1.0]
                for j in range(n - 1, 0, -1):
                    behind[j - 1] += behind[j]
                    for i, _, s, _ in by_end[j]:
                        behind[i] += behind[j] * exp(min(s, 30.0))
                for j, ends in by_end.items():
                    for i, kind, s, features in ends:
                        slope = (gold.get((bounds[i], bounds[j])) == kind) - ahead[i] * exp(min(s, 30.0)) * behind[j] / ahead[-1]
                        if abs(slope) > 1e-4:
                            for f in features:
                                squares[f, kind] += slope * slope
                                self.weights[f, kind] += rate * (slope - decay * self.weights[f, kind]) / squares[f, kind] ** 0.5

    def decode(self, field: str, cue: str) -> list[Span]:
        """The best-scoring entities of a field."""
        bounds, segments = _segments(field, cue)
        if not segments:
            return []
        by_end, best, back = self._scored(segments), [0.0], [None]
        for j in range(1, len(bounds)):
            score, step = best[j - 1], None
            for i, kind, s, _ in by_end.get(j, ()):
                if best[i] + s > score:
                    score, step = best[i] + s, (i, kind)
            best.append(score)
            back.append(step)
        found, j = [], len(bounds) - 1
        while j:
            if step := back[j]:
                found.append((bounds[step[0]], step[1], bounds[j]))
                j = step[0]
            else:
                j -= 1
        return found[::-1]


def made_up_fields(n: int, seed: int = 7) -> list[tuple[str, str, list[Span]]]:
    """Training fields made up from fixed forms; ``#`` stands for a digit.  None is anyone's data."""
    forms = {
        0: ["user##@host.example", "a.b@mail.host.example", "é.x@host.example"],
        1: ["###.##.#.###", "##.##.##.##"],
        2: ["################", "#### #### #### ####", "####-####-####-####", "###############"],
        3: ["+# (###) ###-####", "(###) ###-####", "###-###-####", "+## ### ### ####", "###.###.####", "+############", "### ### ####"],
        None: ["####-##-##", "##:##", "#.#.#", "################", "#,###.##", "########", "## ## ##", "####-####", "#### ####", "###############", "##.##.####", "@name", "a@b", "#### - ####", "##.#.#.3##", "7##.##.#.##", "#.#.9##.#"],
    }
    cues = {0: ["mail", "contact", ""], 1: ["host", "from", ""], 2: ["card", "visa", ""], 3: ["call", "phone", "tel", ""], None: ["on", "version", "order", "number", "of", ""]}
    rng, found = random.Random(seed), []
    for k in range(n):
        kind = (0, 1, 2, 3, None, None, None)[k % 7]
        value = "".join(rng.choice("0123456789") if c == "#" else c for c in rng.choice(forms[kind]))
        digits = re.sub("[^0-9]", "", value)
        if kind == 1:
            value = ".".join(str(rng.randrange(256)) for _ in range(4))
        if len(digits) >= 14 and "+" not in value and luhn(digits) != (kind == 2):
            last = next(d for d in "0123456789" if luhn(digits[:-1] + d))
            value = value[:-1] + (last if kind == 2 else str((int(last) + rng.randrange(1, 10)) % 10))
        field = value + rng.choice(["", "", "."])
        found.append((field, rng.choice(cues[kind]), [] if kind is None else [(0, kind, len(value))]))
    return found


@lru_cache(1)
def trained_weights() -> dict[tuple[str, int], float]:
    """Weights learnt from the made-up fields; the same on every call."""
    model = SpanModel()
    model.learn(made_up_fields(700))
    return dict(model.weights)


def find_spans(text: str, model: SpanModel) -> list[tuple[int, int, int, bool]]:
    """Start, kind, end and whether the exact rules hold, in order, for all personal data of a text."""
    certain = certain_spans(text)
    found = [(*s, True) for s in certain]
    i = 0
    for start, end in _fields(text):
        if end - start < 6:
            continue
        while i < len(certain) and certain[i][2] <= start:
            i += 1
        # What is certain splits the field; the model decides on the rest.
        free, rest = start, []
        for at, _, to in takewhile(lambda s: s[0] < end, islice(certain, i, None)):
            rest.append((free, at))
            free = max(free, to)
        for a, b in [*rest, (free, end)]:
            if b - a >= 6:
                cue = _CUE.search(text, max(0, a - 24), a)
                found += [(a + s, k, a + e, False) for s, k, e in model.decode(text[a:b], cue[1].lower() if cue else "")]
    return sorted(found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` (start, kind, end, certain; code points, end exclusive) of every whole text.

    Certain spans of different kinds may overlap; others overlap nothing.  Null texts count as
    empty and have no spans; repeated rows stay.
    """
    weights = trained_weights()
    span = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("certain", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SpanModel()
        model.weights.update(weights)
        for block in text_blocks(batches):
            rows = [
                [{"start": s, "kind": KINDS[k], "end": e, "certain": c} for s, k, e, c in find_spans(t, model)]
                for t in block.column("text").to_numpy(zero_copy_only=False).tolist()
            ]
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(rows, pa.list_(span))], ["doc_id", "text", "spans"])

    return id_and_text(docs).mapInArrow(find, "doc_id long, text string, spans array<struct<start:int,kind:string,end:int,certain:boolean>>")


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one."""
    parts, free = [], 0
    for start, kind, end, _ in spans:
        if start >= free:
            parts += [text[free:start], f"[{KINDS[kind].upper()}]"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in column ``text`` replaced by its kind, as in ``[EMAIL]``.

    Every row and every other column stays as it is; a null text stays null.
    """
    weights = trained_weights()
    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SpanModel()
        model.weights.update(weights)
        for block in text_blocks(batches):
            texts = [t and masked(t, find_spans(t, model)) for t in block.column(place).to_numpy(zero_copy_only=False).tolist()]
            yield block.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)
