"""Both searches for near-copies against comparing all pairs, on texts that crowd together."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pedalflow.llm import tables
from pedalflow.llm.jaccard_join import similar_texts
from pedalflow.llm.linking import common_shingles, repeated, shared_shingles
from pedalflow.llm.sketch_groups import near_duplicates, sketches


def crowded_texts() -> list[tuple[int, str | None]]:
    """Texts made up for the test: one text with few to many words changed, and texts that share a long passage."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    base, passage = [word() for _ in range(150)], [word() for _ in range(100)]
    texts = []
    for _ in range(150):
        own = list(base)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(len(own))] = word()
        texts.append(" ".join(own))
    for extra in (67, 18, 8):
        texts += [" ".join(passage + [word() for _ in range(extra)]) for _ in range(60)]
    rows = list(enumerate(texts))
    return rows + [(900, None), (901, ""), (902, texts[3].upper()), (903, texts[3]), (903, texts[3]), (904, "two words"), (905, "Two words")]


def plain_groups(rows, size, percent):
    sets, root = [], {}
    for ident, text in rows:
        w = (text or "").lower().split()
        sets.append((ident, {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}))
        root[ident] = ident

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return Counter((ident, len(x), find(ident)) for ident, x in sets)


@pytest.mark.parametrize("search", [similar_texts, near_duplicates])
@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_no_link_is_lost_or_made_up(spark, search, size, percent):
    rows = crowded_texts()
    found = search(spark.createDataFrame(rows, "doc_id int, text string"), size=size, percent=percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == plain_groups(rows, size, percent)
    if search is near_duplicates:
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_sketches_fill_and_agree_as_often_as_sets_do():
    rng = np.random.default_rng(3)
    pool = rng.integers(1, 2**63, 3000).astype(np.uint64)
    few, left, right = pool[:2], np.sort(pool[:2000]), np.sort(pool[500:2500])
    table = sketches(np.concatenate([few, left, right]), np.array([0, 2, 2002, 4002]), 400)
    assert (table != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
    assert abs((table[1] == table[2]).mean() - 1500 / 2500) < 0.08


def test_no_texts(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id int, text string")).isEmpty()


def test_common_shingles_are_counted_in_all_texts(spark):
    sets = [np.array([7, 100 + i], np.uint64) for i in range(30)]
    shingles, counts = next(shared_shingles(iter(sets)))
    assert shingles.tolist() == [7] and counts.tolist() == [30]
    parts = spark.createDataFrame([(7, 6), (7, 5), (8, 9), (-1, 12)], "shingle long, texts long")
    assert common_shingles(parts, 40).tolist() == [7, 2**64 - 1]
    assert common_shingles(parts, 12_000).tolist() == [2**64 - 1]


def test_repeated_keys_are_added_up_without_a_table_of_all(spark):
    keys = spark.range(-20_000, 20_000, numPartitions=3).selectExpr("id AS entry", "1L AS texts")
    more = keys.where("entry % 7 = 0").selectExpr("entry", "2L AS texts")
    found = repeated(keys.unionByName(more).unionByName(more))
    assert sorted(map(tuple, found.collect())) == [(i, 5) for i in range(-20_000, 20_000) if i % 7 == 0]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert repeated(keys.limit(0)).isEmpty()


def test_settled_groups_are_stored_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(tables, "saved", lambda df, name: stored.append(name) or df.localCheckpoint())
    star = spark.createDataFrame([(1, n) for n in range(2, 30)] + [(40, 41), (50, 50)], "a long, b long")
    found = {r.node: r.root for r in tables.components(star).collect()}
    assert found == {**dict.fromkeys(range(1, 30), 1), 40: 40, 41: 40}
    assert len(stored) == 1
    chain = spark.createDataFrame([(n, n + 1) for n in range(20)], "a long, b long")
    assert {r.node: r.root for r in tables.components(chain).collect()} == dict.fromkeys(range(21), 0)
