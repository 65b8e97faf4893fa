"""Find secrets in texts with Spark's own expressions.

Three patterns find assignments of credentials, cloud access keys and long hexadecimal strings.
Beyond them, every long string without spaces is a candidate: a window slides over it, the counts
of its characters are updated by the one that enters and the one that leaves, and the string is a
secret where the Shannon entropy of a window passes the limit of its character class.  Candidates on the
allow-list (examples, identifiers, words joined by signs) are left out.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text

KEYWORDS = "password|passwd|secret|token|api_?key"
#: Kind and pattern; matches that the last column of ``_long_enough`` refuses are dropped.
PATTERNS = {
    "assign": rf"""(?i:{KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "(?<![0-9a-f])[0-9a-f]{24,}",
}
#: Characters in a window.
WINDOW = 20
CANDIDATE = f"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Character classes: the strings that they take, their alphabet and the least entropy in bits of a secret's window.
#: With letters of one case, a letter and a digit must touch, as names with a date or a number do not count.
CLASSES = (
    ("^[0-9A-Fa-f]+$", "0123456789abcdef", 3.0),
    ("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=", 3.8),
    ("^(?=.*([0-9][a-z]|[a-z][0-9]))[^A-Z]+$", "abcdefghijklmnopqrstuvwxyz0123456789+/-_=", 3.5),
    ("^(?=.*([0-9][A-Z]|[A-Z][0-9]))[^a-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/-_=", 3.4),
)
#: Strings that look random but are known not to be secret.
ALLOWED = (
    "(?i)example|sample|placeholder|changeme|dummy",
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^[0-9]+$",
    "^[A-Za-z+/_=-]*$",
)
SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Start and end of each match, from the lengths of what lies between matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(pair["match"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    none = F.from_json(F.lit("[]"), f"array<{SPAN[:-1]},match:string>>")
    counted = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), counted).otherwise(none)


def window_entropy(value: Column, alphabet: str) -> Column:
    """The highest Shannon entropy, in bits, of any ``WINDOW`` characters in a row."""
    terms = F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(WINDOW + 1)))
    # Each character's place in the alphabet, and that of the one that leaves the window when it enters.
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    steps = F.arrays_zip(places.alias("enters"), F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), places), 1, F.length(value)).alias("leaves"))

    def slide(state: Column, step: Column) -> Column:
        enters, leaves, i = step["enters"], step["leaves"], state["i"] + 1
        count = lambda p: F.when(p > 0, F.get(state["counts"], p - 1)).otherwise(0)
        same = enters == leaves
        change = lambda p, by: F.when(same | (p == 0), 0.0).otherwise(F.get(terms, count(p) + by) - F.get(terms, count(p)))
        total = state["total"] + change(enters, 1) + change(leaves, -1)
        counts = F.when(same, state["counts"]).otherwise(F.transform(state["counts"], lambda n, k: n + (k + 1 == enters).cast("int") - (k + 1 == leaves).cast("int")))
        least = F.when(i >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(i.alias("i"), counts.alias("counts"), total.alias("total"), least.alias("least"))

    start = F.struct(F.lit(0).alias("i"), F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"), F.lit(WINDOW * log2(WINDOW)).alias("least"))
    return F.aggregate(steps, start, slide, lambda s: log2(WINDOW) - s["least"] / WINDOW)


def is_random(value: Column) -> Column:
    """Whether a candidate is a secret by its class's limit and not on the allow-list."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= value.rlike(pattern)
    checks = F.lit(False)
    for pattern, alphabet, limit in reversed(CLASSES):
        held = F.lower(value) if alphabet.islower() else value
        checks = F.when(value.rlike(pattern), window_entropy(held, alphabet) >= limit).otherwise(checks)
    return ~allowed & checks


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text: start, rank, kind and end (code points, end exclusive), in order.

    Kinds are those of ``PATTERNS`` and ``entropy`` for other random strings, which never overlap
    them.  Null and empty texts have no spans; repeated rows stay.
    """
    text = F.col("text")
    rows = id_and_text(docs)
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        rows = rows.withColumn(kind, _spans(text, pattern, kind, rank))
    # A credential has at least six characters.
    rows = rows.withColumn("assign", F.filter("assign", lambda s: F.length(F.regexp_extract(s["match"], PATTERNS["assign"], 1)) >= 6))
    rows = rows.withColumn("known", F.concat(*PATTERNS)).withColumn("random", _spans(text, CANDIDATE, "entropy", len(PATTERNS)))
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    rows = rows.withColumn("random", F.filter("random", lambda s: apart(s) & is_random(s["match"])))
    spans = F.transform(F.array_sort(F.concat("known", "random")), lambda s: s.dropFields("match"))
    return rows.select("doc_id", spans.cast(f"array<{SPAN}>").alias("spans"))
