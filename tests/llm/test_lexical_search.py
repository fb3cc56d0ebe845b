"""Ranked search against scoring every text for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

from pedalflow.llm import lexical_search
from pedalflow.llm.lexical_search import search_texts


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(texts, items, most):
    counted = [(i, Counter(terms_of(t))) for i, t in texts]
    sizes = [sum(c.values()) for _, c in counted]
    total, length = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(w for _, c in counted for w in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    found = []
    for item, words in wanted.items():
        scored = []
        for (ident, count), n in zip(counted, sizes, strict=True):
            spread = 50 + 50 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[w] + 1))) * (1000000000 * count[w] // (1000 * count[w] + 20 * spread)) for w in words if w in count)
            if score > 0:
                scored.append((-score, ident))
        found += [(item, rank, ident, -less) for rank, (less, ident) in enumerate(sorted(scored)[:most], 1)]
    return found


def rows_of(spark, folder):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    # Rows made up for the test: nulls, no terms, a long text, and copies that tie.
    long = " ".join(f"w{i % 977}" for i in range(40_000))
    texts += [(9001, None), (9002, ""), (9003, "?! ."), (9004, long), *((9100 + i, "Same old WORDS, w5 again") for i in range(30))]
    return texts, items + [(8001, None), (8002, "--"), (8003, "words w5 Unseen"), (8003, "same same"), (8004, "w5 w6 w7")]


def test_equals_scoring_every_text(spark, small, monkeypatch):
    texts, items = rows_of(spark, small)
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for cells, items_a_pass in ((1 << 23, 512), (1, 20)):
        monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
        monkeypatch.setattr(lexical_search, "PASS_ITEMS", items_a_pass)
        found = search_texts(documents, wanted, most=20).collect()
        assert Counter(map(tuple, found)) == Counter(plain_search(texts, items, 20))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "some text")], "doc_id long, item_id long, text string")
    assert search_texts(none, some).isEmpty() and search_texts(some, none).isEmpty()
    assert search_texts(some, some).first().rank == 1
