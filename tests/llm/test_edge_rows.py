"""Every operator on odd rows: nulls, empty and very long texts, repeats, ties, no rows, clashing extra columns.

All texts are made up for the tests.
"""

import os

import pytest

from marquee.llm import conversations, fingerprints, packing, personal_data, quality, toxicity, vector_codes

SCHEMA = "doc_id long, text string, lang string, ids string, spans string, digest string, bands string, part string, kept string"
LONG = "word " * 60_000
ROWS = [(1, None), (2, ""), (3, " "), (4, "one two three four five six"), (5, "one two three four five six"), (6, LONG), (7, "x" * 100_000), (8, "a@b.example " * 3), (9, "é中\U0001f600\n\n \t"), (None, "no id"), (-4, "negative")]


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, *["x"] * 7) for r in ROWS], SCHEMA).repartition(3)


def labels(docs):
    return docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic", "cast(doc_id % 2 as int) as quality", "lang as text")


def test_fingerprints_leave_out_rows_without_id(docs):
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert len(found) == len(ROWS) - 1
    assert found[1].fingerprint == found[2].fingerprint == "" and found[2].near_next == 1.0
    assert found[4].fingerprint == found[5].fingerprint and found[5].near_next == 1.0
    assert fingerprints.fingerprint_documents(docs.limit(0)).collect() == []


def test_packing_covers_every_id_once(docs):
    rows = packing.pack(docs, model("byte_bpe_50k.json"), 2, 1024).collect()
    assert {r.doc_id for r in rows} == {r[0] for r in ROWS}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack(docs.limit(0), model("byte_bpe_50k.json"), 2).collect() == []


def test_conversations_of_odd_rows(spark):
    rows = [(None, None, None, None), (1, 0, "user", None), (1, None, "", LONG), (2, 0, "tool", "Hi."), (2, 0, "tool", "Hi."), (2, 1, "assistant", "Yes.")]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], "conv_id long, turn long, role string, text string, audit string, hash1 string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.cost, r.audit) for r in conversations.repair_digests(turns).collect()}
    assert found == {None: (0, 1, 0, 0, 4, "D"), 1: (0, 1, 0, 1, 8, "DD"), 2: (0, 0, 1, 0, 7, "RDK")}
    assert conversations.repair_digests(turns.limit(0)).collect() == []


def test_vectors_that_cannot_be_coded_are_left_out(spark):
    good, nan, inf = [0.5] * 8, float("nan"), float("inf")
    rows = [(1, good), (1, good), (2, None), (3, [None, *good[1:]]), (4, [nan, *good[1:]]), (5, [-inf, *good[1:]]), (None, [0.25] * 8)]
    table = spark.createDataFrame([(*r, None, 7) for r in rows], "vec_id long, embedding array<float>, label int, error int")
    codes, books = vector_codes.compress_vectors(table, keep=("label",))
    assert sorted((r.vec_id or 0, r.error, r.label) for r in codes.collect()) == [(0, 0, None), (1, 0, None), (1, 0, None)]
    codes, books = vector_codes.compress_vectors(table.where("vec_id > 1"))
    assert codes.collect() == [] and books is None
