"""People, duplicate entries and similar titles on small catalogues made up for the test, and undone appends."""

import itertools
import math
import os
import random

import pytest

from marquee.operators import groups
from marquee.plans import jobs
from marquee.plans.feed import best_known_catalogue
from marquee.schema import CATALOGUE_COLUMNS

ENTRY = "show_id string, title string, type string, release_year bigint, director string, cast_members string, listed_in string"


def features(entry):
    split = lambda text: {p.strip(" ") for p in (text or "").split(",")} - {""}
    return {("person", p) for p in split(entry.director) | split(entry.cast_members)} | {("genre", g) for g in split(entry.listed_in)}


def exact_lists(entries):
    """Each entry's ten highest similarities, and all similarities, from comparing all pairs."""
    have = {e.show_id: features(e) for e in entries}
    count = {}
    for f in itertools.chain.from_iterable(have.values()):
        count[f] = count.get(f, 0) + 1
    weigh = lambda fs: sum(math.log(len(have) / count[f]) for f in fs)
    total = {a: weigh(fs) for a, fs in have.items()}
    scores = {}
    for a, b in itertools.combinations(have, 2):
        shared = weigh(have[a] & have[b])
        if shared > 0:
            scores[a, b] = scores[b, a] = shared / (total[a] + total[b] - shared)
    lists = {}
    for (a, _), s in scores.items():
        lists.setdefault(a, []).append(s)
    return {a: sorted(s, reverse=True)[:10] for a, s in lists.items()}, scores


def test_groups_of_chains_stars_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (None, 7), (7, None)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(230)]
    group = {}
    for a, b in links:
        if None not in (a, b) and a != b:
            both = group.setdefault(a, {a}) | group.setdefault(b, {b})
            group.update(dict.fromkeys(both, both))
    got = groups.linked_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == sorted((node, min(nodes)) for node, nodes in group.items())


def test_an_undone_append_leaves_the_table_as_before(spark, scratch):
    def rows(*values):
        data = [(show, None, title) + (None,) * 9 for show, title in values]
        return spark.createDataFrame(data, ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS))

    batch = rows(("s1", "A"), ("s1", "A"), (None, "B"), ("s9", "never stored"))
    path = jobs.copy_table(rows(("s1", "A"), ("s1", "A"), ("s1", "A"), (None, "B"), ("s2", "A"), ("s2", "A")), f"{scratch}/store")
    left = jobs.undo_append(batch, path)
    expected = [("s1", "A"), ("s2", "A"), ("s2", "A")]
    assert sorted((r.show_id, r.title) for r in left.collect()) == expected
    batch.write.mode("append").parquet(path)
    assert sorted((r.show_id, r.title) for r in jobs.undo_append(batch, path).collect()) == expected
