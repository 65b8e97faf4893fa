"""The methods against plain versions of them; all texts are made up for the tests."""

import io
import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import conversations, exact_dedup, fingerprints, near_dedup, packing, personal_data, quality, secret_scan, token_files, toxicity, vector_codes, warc
from marquee.llm.tokenizing import LibraryEncoder

FOLDER = os.environ["TOKENIZER_DIR"]


def odd_texts(n=1500):
    rng = random.Random(3)
    return ["", " ", "  a  b ", "<s> <|endoftext|>", "Don't we'LL", *("".join(rng.choice("ab Z\n\t .,'1é²中́▁x  ") for _ in range(rng.randrange(40))) for _ in range(n))]


def cut(ids, counts):
    ends = np.cumsum(counts)
    return [ids[e - n : e].tolist() for e, n in zip(ends, counts)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_librarys(name):
    encoder, texts = LibraryEncoder(os.path.join(FOLDER, name)), odd_texts()
    assert cut(*encoder.encode(pa.array(texts))) == [encoder.encode_text(t) for t in texts]


def test_elias_fano_gives_single_numbers_and_all():
    rng = np.random.default_rng(1)
    for values in ([], [0], [7, 7, 7], np.cumsum(rng.integers(0, 5000, 2000)), np.arange(600), [0, 2**40]):
        values = np.array(values, np.int64)
        coded = token_files.EliasFano.from_bytes(token_files.EliasFano.of(values).to_bytes())
        assert coded.values().tolist() == values.tolist() == [coded[i] for i in range(len(values))]


def test_plans_come_close_to_the_least_possible():
    lengths = np.random.default_rng(2).integers(1, 1025, 20_000)
    counts = {int(x): int(n) for x, n in zip(*np.unique(lengths, return_counts=True))}
    plan = packing.plan_sequences(counts, 1024)
    loads = np.bincount(plan.sequence_of(np.arange(len(lengths))), np.sort(lengths)[::-1], plan.count)
    assert loads.max() <= 1024 and loads.min() > 0
    assert plan.count <= 1.01 * lengths.sum() / 1024


def test_full_pieces_take_one_sequence_each_in_every_plan():
    for small in packing.SMALL:
        assert packing.plan_sequences({1024: 5, 600: 2, 400: 2}, 1024, small=small).count == 7


def test_damaged_archives_lose_only_what_is_damaged():
    import zlib

    records = [warc.page_record(i, "http://x.example", b"page %d " % i * 50, None, "2025-01-01T00:00:00Z") for i in range(6)]
    packer = lambda r: (p := zlib.compressobj(wbits=31)).compress(r) + p.flush()
    for parts in (records, [packer(r) for r in records]):
        parts = list(parts)
        middle = len(parts[2]) // 2
        parts[2] = parts[2][:middle] + b"\0\1\2" + parts[2][middle + 3 :]  # deliberately damaged
        parts.insert(5, b"junk WARC/1. \x1f\x8b\x08 junk")
        rows = list(warc.salvage(pa.PythonFile(io.BytesIO(b"".join(parts)), "r"), len(b"".join(parts))))
        assert [r["record_id"] for r in rows if "damage" not in r] == [f"urn:page:{i}" for i in (0, 1, 3, 4, 5)]
        assert sorted((r["offset"], r["size"]) for r in rows if "damage" in r) == [(len(b"".join(parts[:i])), len(parts[i])) for i in (2, 5)]
        ends = [(r["offset"], r["offset"] + r["size"]) for r in rows]
        assert all(a[1] == b[0] for a, b in pairwise(ends))


def test_equal_passages_share_fingerprints_at_any_offset():
    rng = random.Random(9)
    text = " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400))
    other = " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400))
    a, b, c = fingerprints.fingerprint([text, "moved " + text, other])
    assert fingerprints.likeness(a, b) > 0.85 and fingerprints.likeness(a, c) < 0.1


def test_clashing_digests_are_told_apart_by_their_bytes(spark):
    docs = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "aa"), (4, "c"), (5, "b  b"), (6, "b b")], "doc_id long, text string")
    for digest in (exact_dedup.sha256, F.length):  # the second one clashes on purpose
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs, digest).collect()}
        assert found == {1: (1, 2, True), 2: (2, 1, True), 3: (1, 2, False), 4: (4, 1, True), 5: (5, 2, True), 6: (5, 2, False)}


def test_near_copies_are_the_pairs_above_the_threshold(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    base = [[word() for _ in range(200)] for _ in range(30)]
    rows = []
    for i, words in enumerate(base):
        near, far = list(words), list(words)
        near[50] = word()
        for k in range(0, 200, 12):
            far[k] = word()
        rows += [(3 * i, " ".join(words)), (3 * i + 1, " ".join(near).upper() + "!"), (3 * i + 2, " ".join(far))]
    found = {r.doc_id: r.class_id for r in near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - (i % 3 == 1) for i in range(90)}


def test_shingle_weights_do_not_depend_on_the_tasks(spark):
    docs = spark.createDataFrame([(i, f"own{i} a{i} b{i} c{i} d{i}" + " five words that many share" * (i % 10 == 0)) for i in range(200)], "doc_id long, text string")
    found = []
    for tasks in (1, 50):
        weights = near_dedup.document_frequencies(docs.repartition(tasks))
        shingles, counts, _, _ = near_dedup.shingle_counts(["five words that many share", "rare words that nobody has"])
        found.append(weights.log(shingles, counts).tolist())
    assert found[0] == found[1] and found[0][0] < found[0][1]


def test_near_copies_are_found_among_many_that_share_a_passage(spark):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n)]
    passage, rows = words(330), []
    for i in range(1500):
        rows.append((i, " ".join(passage + words(70))))
    for i in range(60):  # similarity 0.82 or more, three quarters of the joint shingles from the passage
        own = words(70)
        rows += [(10_000 + 2 * i + k, " ".join(passage + own[:32] + words(38))) for k in range(2)]
    found = {r.doc_id: r.class_id for r in near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert found == {i: i - i % 2 if i >= 10_000 else i for i, _ in rows}


def edited(rng, words, changes, word):
    places = set(rng.sample(range(len(words)), changes))
    return [word() if i in places else w for i, w in enumerate(words)]


def test_edited_copies_in_a_large_group_are_found(spark):
    """Each has seven of 250 words changed: like the original, but hardly any two like each other."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    rows = []
    for group in range(4):
        original = [word() for _ in range(250)]
        rows += [(1000 * group + i, " ".join(original if i in (7, 8) else edited(rng, original, 7, word))) for i in range(150)]
    found = [r.class_id == r.doc_id // 1000 * 1000 for r in near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(found) == 600 and sum(found) >= 590


def test_texts_of_a_large_band_are_cut_into_shingles_block_by_block(monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(300)]
    texts += [t + " end" for t in texts[:40]] + ["", "?", "a"]
    ids, classes, parts = list(range(len(texts))), np.arange(len(texts)), np.zeros(len(texts), int)
    whole = near_dedup.similar_across(ids, texts, classes, parts, 0.8)
    assert {(i, i + 300) for i in range(40)} == set(whole)
    sizes, count = [], near_dedup.shingle_counts
    monkeypatch.setattr(near_dedup, "_BLOCK", 5000)
    monkeypatch.setattr(near_dedup, "shingle_counts", lambda texts, *rest: sizes.append(sum(map(len, texts))) or count(texts, *rest))
    assert near_dedup.similar_across(ids, texts, classes, parts, 0.8) == whole
    assert max(sizes) < 5000 + 200 and sum(sizes) == sum(map(len, texts))


def test_all_members_of_a_band_are_compared(spark, monkeypatch):
    """One favourite, with most copies, is a stranger to 40 pairs of near copies that share a passage with it."""
    monkeypatch.setattr(near_dedup, "FAVOURITES", 1)
    monkeypatch.setattr(near_dedup, "CROWDED", 2)  # no samples of rare shingles
    monkeypatch.setattr(near_dedup, "PART_DOCUMENTS", 30)
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n)]
    passage = words(200)
    stranger = " ".join(passage + words(80))
    rows = [(i, stranger) for i in range(3)]
    for i in range(40):
        own = words(80)
        rows += [(100 + 2 * i, " ".join(passage + own)), (101 + 2 * i, " ".join(passage + own[:-1] + words(1)))]
    found = {r.doc_id: r.class_id for r in near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - i % 2 if i >= 100 else 0 for i, _ in rows}


@pytest.mark.parametrize("columns", [3, 4096])
def test_links_join_all_classes_with_similar_texts(monkeypatch, columns):
    monkeypatch.setattr(near_dedup, "PART_COLUMNS", columns)
    rng = random.Random(10)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") * 2
    texts = []
    for _ in range(12):
        original = [word() for _ in range(60)]
        texts += [" ".join(edited(rng, original, 3, word)) for _ in range(12)]
    texts += ["", "?", "aa"]
    n = len(texts)
    classes, parts = np.arange(n) // 2, np.arange(n) % 2
    shingles, counts, starts, _ = near_dedup.shingle_counts(texts, near_dedup.COMPARED_WORDS)
    ends = np.append(starts[1:], len(shingles))
    bags = [(shingles[s:e], counts[s:e]) for s, e in zip(starts, ends)]
    for part in (parts, parts * 0):
        alike = [(i, j) for i in range(n) for j in range(i) if (part[i] != part[j] or not part.any()) and near_dedup.similarity(bags[i], bags[j]) >= 0.8]
        links = near_dedup.similar_across(list(range(n)), texts, classes, part, 0.8)
        assert links and {tuple(sorted(x, reverse=True)) for x in links} <= set(alike)

        def groups(pairs):
            of = classes.tolist()
            for i, j in pairs:
                a, b = of[i], of[j]
                of = [a if c == b else c for c in of]
            return {frozenset(i for i in range(n) if of[i] == c) for c in of}

        assert groups(links) == groups(alike)


def test_personal_data_without_exact_form_is_found_too(spark):
    text = "call (212) 555-0142 or +1 (212) 555-0199, host 10.0.0.300, on 2021-03-04 at 10:30"  # made up
    spans = {text[s:e]: (k, c) for s, k, e, c in personal_data.find_spans(text, _span_model())}
    assert spans["+1 (212) 555-0199"] == (3, True) and spans["(212) 555-0142"] == (3, False) and len(spans) == 2


def test_long_runs_of_addresses_are_split_to_the_end():
    text = " ".join(f"10.20.{i}.{200 - i}" for i in range(100))  # made up
    spans = personal_data.find_spans(text, _span_model())
    assert [text[s:e] for s, _, e, _ in spans] == text.split() and all(c for *_, c in spans)


def _span_model():
    model = personal_data.SpanModel()
    model.weights.update(personal_data.trained_weights())
    return model


def test_window_entropy_matches_a_plain_count(spark):
    from collections import Counter
    from math import log2

    alphabet, n = "0123456789abcdef", secret_scan.WINDOW
    texts = ["".join(random.Random(i).choice(alphabet[: 2 + i]) for _ in range(20 + i)) for i in range(14)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secret_scan.window_entropy(F.col("t"), alphabet).alias("h")).collect()
    plain = lambda w: -sum(c / n * log2(c / n) for c in Counter(w).values())
    for r in rows:
        assert r.h == pytest.approx(max(plain(r.t[i : i + n]) for i in range(len(r.t) - n + 1)))


def test_random_strings_are_secrets_unless_allowed(spark):
    # Made-up strings, none of them a credential.
    texts = ["key q8Zr2LmX0vTb7NcY5wPd9K here", "see EXAMPLEq8Zr2LmX0vTb7NcY5wPd9K", "some/long/path/to/a/file/name", "token: abcdef1"]
    rows = secret_scan.find_secrets(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in rows] == [["entropy"], [], [], ["assign"]]


def test_random_strings_of_one_letter_case_are_secrets(spark):
    # Made-up strings, none of them a credential.
    texts = ["key q8zr2lmx0vtb7ncy5wpd9khj here", "key Q7ZR2LMX3VTB6NCY5WPD4KHJ here", "see zzzz1111zzzz1111zzzz1111", "some-long-file-name-of-2021-03-04"]
    rows = secret_scan.find_secrets(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in rows] == [[("entropy", 4, 28)], [("entropy", 4, 28)], [], []]


def test_toxicity_of_documents_held_out(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(200)]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(60)]
        if i % 4 == 0:
            text[rng.randrange(60)] = text[rng.randrange(60)] = rng.choice(["zorkish", "zorkest", "vilest"])  # made-up insults
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 400")).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 4 == 0) for r in scored]) > 0.97


def test_word_and_pair_probabilities_equal_a_sum_over_all_labellings():
    from itertools import product

    rng = np.random.default_rng(3)
    tagger = toxicity.Tagger(rng.normal(0, 1, toxicity.BUCKETS), bias=0.3, follow=1.2)
    features, heads = rng.integers(0, 50, (9, 5)).astype(np.int32), np.array([0, 4, 5])
    scores = tagger.weights[features].sum(1) + 0.3
    single, pairs, total = np.zeros(9), np.zeros(9), 0.0
    for labels in product((0, 1), repeat=9):
        y = np.array(labels)
        both = np.append(0, y[1:] * y[:-1])
        both[heads] = 0
        weight = np.exp((scores * y).sum() + 1.2 * both.sum())
        single, pairs, total = single + weight * y, pairs + weight * both, total + weight
    found = tagger.marginals(features, heads)
    assert np.allclose(found[0], single / total) and np.allclose(found[1], pairs / total)


def test_long_paths_are_no_secrets_and_are_scanned_quickly(spark):
    # Made-up strings, none of them a credential.
    texts = ["ab/" * 100_000 + "1", "ab/" * 100_000, "x" * 299_999 + "7"]
    rows = secret_scan.find_secrets(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert [r.spans for r in rows] == [[], [], []]


def test_exact_spans_equal_a_plain_search():
    import re

    rng = random.Random(12)
    patterns = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind, value):
        digits = [int(d) for d in value if d.isdigit()]
        if kind == 1:
            return all(int(p) <= 255 for p in value.split("."))
        luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == 0 or (14 <= len(digits) <= 19 and luhn if kind == 2 else 10 <= len(digits) <= 15)

    parts = ["1", "25", "4111 1111 1111 1111", ".", "-", " ", "+", "@", "a", "b.c", "(555)", "10.0.0.1", "é", "\n", "0000000"]  # made up
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        plain = sorted((m.start(), kind, m.end()) for kind, p in patterns.items() for m in re.finditer(p, text) if fits(kind, m[0]))
        assert personal_data.certain_spans(text) == plain
        spans = personal_data.find_spans(text, _span_model())
        sure = [s for s in spans if s[3]]
        assert not [s for s in spans if not s[3] for t in sure if s[0] < t[2] and t[0] < s[2]]


def test_texts_without_spaces_take_linear_time():
    from time import process_time

    began = process_time()
    for text in ("中" * 1_000_000, "Qx9zb3" * 150_000, "x" * 1_000_000 + "@"):
        assert personal_data.find_spans(text, _span_model()) == []
    assert process_time() - began < 20


def test_one_wrong_length_costs_one_record():
    records = [warc.page_record(i, "http://x.example", b"page %d " % i * 2000, None, "2025-01-01T00:00:00Z") for i in range(200)]
    for length in (b"999999999", b"400000"):  # deliberately wrong
        parts = list(records)
        parts[3] = parts[3].replace(b"Content-Length: ", b"Content-Length: " + length, 2)
        data = b"".join(parts)
        rows = list(warc.salvage(pa.PythonFile(io.BytesIO(data), "r"), len(data)))
        assert [r["record_id"] for r in rows if "damage" not in r] == [f"urn:page:{i}" for i in range(200) if i != 3]


def test_cheapest_repairs_equal_a_search_of_all():
    from functools import cache

    repairs, rng = conversations.Repairs(), random.Random(1)
    following = {"": "su", "s": "u", "u": "a", "a": "u"}

    def plain(turns):
        @cache
        def best(i, last, inserted):
            options = [(0, "")] if i == len(turns) and last in ("", "a") else []
            if i < len(turns):
                role, fault = turns[i]
                cost, edits = best(i + 1, last, 0)
                options.append((4 + cost, "D" + edits))
                for to in following[last] if fault != "bad" else "":
                    if to == role or to != "s":
                        cost, edits = best(i + 1, to, 0)
                        options.append((cost + 3 * (to != role) + 3 * (fault == "cut"), ("K" if to == role else "R") + edits))
            if inserted < 3:
                for to in following[last].replace("s", ""):
                    cost, edits = best(i, to, inserted + 1)
                    options.append((3 + cost, "I" + edits))
            return min(options, default=(10**6, ""))

        return best(0, "", 0)

    for _ in range(1500):
        turns = [(rng.choice("suat"), rng.choice(["", "", "cut", "bad"])) for _ in range(rng.randrange(13))]
        symbols = bytes(0 if fault == "bad" else 1 + 2 * "suat".index(role) + (fault == "cut") for role, fault in turns)
        assert repairs.cheapest(symbols) == plain(tuple(turns))


def test_repaired_conversations(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello?"), (2, 0, "system", "Be kind."), (2, 1, "assistant", "Good day!"), (3, 0, "user", "Well"), (3, 0, "user", "Well")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = conversations.apply_repairs(turns, conversations.find_repairs(turns)).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in found] == [
        (1, "K", "user", "Hi."), (1, "R", "assistant", "Hello?"), (2, "K", "system", "Be kind."), (2, "I", "user", ""), (2, "K", "assistant", "Good day!")]


def test_nearest_entries_equal_a_search_of_all():
    rng = np.random.default_rng(4)
    for spread in (2, 5, 900):  # small ones have many ties and equal entries
        entries, points = rng.integers(0, spread, (16, 3)), rng.integers(0, spread, (5000, 3))
        distances = ((points[:, None] - entries[None]) ** 2).sum(2)
        nearest, found = vector_codes.Neighbours(entries).nearest(points)
        assert (nearest == distances.argmin(1)).all() and (found == distances.min(1)).all()


def test_codebooks_equal_plain_rounds(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(0, 1, (300, 16)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").repartition(5)
    _, books = vector_codes.compress_vectors(table)
    whole = np.floor(vectors.astype(float) * 4096).astype(int).reshape(300, 8, 2)
    entries = whole[:16].swapaxes(0, 1).copy()
    for _ in range(6):
        for part in range(8):
            nearest = ((whole[:, part][:, None] - entries[part][None]) ** 2).sum(2).argmin(1)
            for e in set(nearest.tolist()):
                members = whole[:, part][nearest == e]
                entries[part, e] = members.sum(0) // len(members)
    assert (books.entries == entries).all()


def test_quality_of_documents_held_out(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 7))) for _ in range(200)]
    rows = []
    for i in range(900):
        text = " ".join(rng.choice(words) for _ in range(80))
        if i % 3 == 0:  # made-up junk somewhere in the text
            at = rng.randrange(len(text))
            text = text[:at] + ("!!&&" * 6 if i % 2 else (rng.choice(words) + " ") * 12) + text[at:]
        rows.append((i, text, int(i % 3 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(docs.select("doc_id", "text"), docs.where("doc_id < 600")).where("doc_id >= 600").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in scored]) > 0.95
