"""The whole corpus pipeline on small tables with repeated and missing ids; all texts are made up."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, digest string, text_hash string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "en", "x", "x") for r in rows], SCHEMA)


def test_one_row_of_each_text_stays(spark):
    docs = table(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, "only here"), (2, "a b"), (3, "a  b"), (None, "no id"), (None, "no id"), (7, None), (8, "")])
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "no id"), (1, "a b"), (2, "only here"), (7, "")]


def test_near_copies_go_and_texts_that_share_an_id_stay(spark):
    rng = random.Random(2)
    words = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    text = words(150)
    docs = table(spark, [(1, " ".join(text)), (3, " ".join([*text, "more"])), (2, " ".join([*text, "too"])), (2, "something else"), (None, " ".join([*text, "again"]))])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text.split()[-1]) for r in kept.collect()) == [(0, "again"), (1, text[-1]), (2, "else"), (2, "too")]


def test_whole_pipeline(spark, scratch):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(300)]
    rows = []
    for i in range(120):
        text = [rng.choice(words) for _ in range(60)]
        if i % 4 == 0:
            text[3:5] = ["zorkish", "zorkest"]  # made-up insults
        rows.append((i, " ".join(text)))
    copies = [(1, rows[1][1]), (None, rows[2][1]), (200, rows[3][1]), (201, rows[5][1] + " end"), (1, rows[7][1])]
    table(spark, rows + copies).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    # Each clean text once; the last copy has the smaller id of its two.
    assert sorted(r.doc_id for r in packed) == sorted([i for i in range(120) if i % 4 and i != 7] + [1])
