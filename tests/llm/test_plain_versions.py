"""Whole operators against plain Python on random small tables with nulls, repeats and ties; all texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, fingerprints, packing, secret_scan, warc


def random_texts(rng, parts, n, longest):
    return [None if rng.random() < 0.05 else "".join(rng.choice(parts) for _ in range(rng.randrange(longest))) for _ in range(n)]


def test_exact_patterns_of_secrets_equal_a_plain_search(spark):
    parts = ["password", "PassWd", "secret", "token", "api_key", "ApiKey", '"', "'", " ", ":", "=", ": ", "AKIA", "AKIA" + "Z9" * 8, "ab12", "0123456789abcdef", "F", "é", "\U0001f600", "\n", "x-y/z"]
    texts = random_texts(random.Random(4), parts, 3000, 14)
    patterns = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+",
    }
    fits = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    seen = set()
    for row in found:
        plain = sorted((m.start(), rank, kind, m.end()) for rank, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, texts[row.doc_id] or "") if fits[kind](m))
        assert [tuple(s) for s in row.spans if s.kind != "entropy"] == plain, texts[row.doc_id]
        seen |= {s[2] for s in plain}
    assert seen == set(patterns)


def test_exact_copies_equal_a_plain_grouping(spark):
    texts = random_texts(random.Random(5), ["a", "b", " ", "\t", "\n ", "\x0b", " "], 600, 5)
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    groups = {}
    for i, t in enumerate(plain):
        groups.setdefault(t, []).append(i)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest) for r in exact_dedup.find_copies(docs).collect()}
    assert got == {i: (groups[t][0], len(groups[t]), groups[t][0] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)}


@pytest.mark.parametrize("least", [0, 4])
def test_archives_hold_every_page(spark, scratch, least):
    pages = random_texts(random.Random(6), ["<p>", "é", "\r\n\r\n", "WARC/1.0\r\n", ""], 300, 4)
    first, expected = {}, {}
    for i, page in enumerate(pages):
        data = (page or "").encode()
        lead = first.setdefault(data, i) if len(data) >= least else i
        expected[f"urn:page:{i}"] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                     "response" if lead == i else "revisit", None if lead == i else f"urn:page:{lead}")
    table = spark.createDataFrame([(i, "http://x.example", p) for i, p in enumerate(pages)], "page_id long, url string, html string").repartition(4)
    records = warc.read_archives(warc.write_archives(table, f"file://{scratch}/archives", least)).collect()
    assert len(records) == len(pages)
    assert {r.record_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records} == expected


def test_fingerprints_of_a_table_equal_those_of_single_texts(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeé中\U0001f600") for _ in range(5)) + " " for _ in range(40)]
    texts = dict(zip(rng.sample(range(-500, 5000), 150), random_texts(rng, words, 150, 120)))
    texts = {i: t or "" for i, t in texts.items()}
    order = sorted(texts, reverse=True)
    docs = spark.createDataFrame([(i, t or None) for i, t in texts.items()], "doc_id long, text string").repartition(6)
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert len(found) == len(texts)
    single = lambda text: fingerprints.fingerprint([text])[0]
    for i, following in zip(order, order[1:] + order[:1]):
        text, other, row = texts[i], texts[following], found[i]
        half = len(text) // 2
        changed = text[: len(text) - half] + other[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == tuple(fingerprints.as_hex(single(t)) for t in (text, changed))
        assert row.near_next == fingerprints.likeness(single(text), single(other))


def test_packed_pieces_hold_the_librarys_ids_in_few_sequences(spark):
    from tokenizers import Tokenizer

    path, capacity, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64, random.Random(8)
    texts = random_texts(rng, ["one ", "two", "\n", "é ", "12"], 500, 90) + ["one " * 500]
    library, plain, lengths = Tokenizer.from_file(path), {}, []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        head = (len(ids) - 1) % capacity + 1
        for piece, start in enumerate([0, *range(head, len(ids), capacity)]):
            held = ids[start : head if piece == 0 else start + capacity]
            plain[i, piece] = (start, len(held), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in held)))
            lengths.append(len(held))
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), path, 2, capacity)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows.collect()} == plain
    used = rows.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= capacity for r in used)
    rooms = []  # best fit, longest first, over the actual pieces
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        best = min(fitting, key=rooms.__getitem__, default=None)
        if best is None:
            rooms.append(capacity - length)
        else:
            rooms[best] -= length
    assert len(used) <= 1.02 * len(rooms)
