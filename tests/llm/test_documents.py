"""Operators on documents against brute-force versions, and the classifier on labels it hasn't seen."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pedalflow.llm.benchmark_overlap import mark_passages
from pedalflow.llm.jaccard_join import similar_texts
from pedalflow.llm.line_rules import judge_lines
from pedalflow.llm.quality_classifier import document_quality, score, train

COLUMNS = "doc_id int, text string, row string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts(spark, small):
    """Stored documents with odd rows made up for the test."""
    rows = [(r.doc_id, r.text, "x") for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    long = " ".join(f"w{i}" for i in range(60_000))
    return rows + [(9001, None, None), (9002, "", None), (9003, " \n\t", None), (9004, "Two words", None), (9005, "two WORDS", None), (9006, long, None), (9007, long + " end", None), (9007, long + " end", None), (9008, "same " * 300, None), (9009, "a\u00a0b c\x0bd e", None)]


def test_similar_texts_equal_all_pairs(spark, texts):
    sets = []
    for doc_id, text, _ in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append((doc_id, {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} - {()}))
    root = {d: d for d, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = similar_texts(spark.createDataFrame(texts, COLUMNS)).collect()
    assert Counter(tuple(r) for r in found) == Counter((d, len(s), find(d)) for d, s in sets)


def test_benchmark_passages_equal_a_plain_search(spark, small, texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    items = [(str(a), b) for a, b in items] + [("none", None), ("odd", "!!"), ("short", "Two words"), (None, "w7 w8 w9 w10 w11 w12 w13 w14 w15 w16")]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item, text in items:
        w = find(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    found = mark_passages(spark.createDataFrame(texts, COLUMNS), spark.createDataFrame(items, "item_id string, text string")).collect()
    want = []
    for doc_id, text, _ in texts:
        w, hit, held = find(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    held |= windows[tuple(w[i : i + size])]
        want.append((doc_id, len(w), len(hit), tuple(sorted(held - {None})), len(w) - len(hit)))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), len(find(r.clean_text))) for r in found) == Counter(want)


def test_line_rules_equal_a_plain_count(spark, texts):
    extra = [(9101, "menu | home | shop | login\n" + "good plain words stand in this line of text number one\n" * 2 + " ".join(f"v{i}" for i in range(60)), None)]
    found = judge_lines(spark.createDataFrame(texts + extra, COLUMNS)).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text").collect()
    want = []
    for doc_id, text, _ in texts + extra:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        hit = {i + k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in range(3)}
        want.append((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit), len(w) < 50 or 2 * len(hit) > len(w)))
    assert Counter(tuple(r)[:7] for r in found) == Counter(want)
    assert not any(r.kept and r.base_failed for r in found)
    cleaned = next(r for r in found if r.doc_id == 9101)
    assert cleaned.kept and "menu" not in cleaned.clean_text and cleaned.clean_text.startswith("good plain")


def test_menus_without_bars_are_dropped(spark):
    entries = [f"Item{i} shop" for i in range(40)]
    prose = "\n".join(f"Line {i} tells of a{i} and b{i}, then it goes on to c{i} and ends with d{i}." for i in range(8))
    short = "A title\n\nHe said:\n“Come in.”\nThen he left.\n"
    menus = ["\n".join(entries), "\n\n".join(entries), *(sep.join(entries) for sep in (" · ", " / ", " › "))]
    rows = [(0, short + prose, None)] + [(i, menu, None) for i, menu in enumerate(menus, 1)] + [(10 + i, prose + "\n" + "\n".join(menu.split("\n")[:9]) + "\n" + short, None) for i, menu in enumerate(menus, 1)]
    found = {r.doc_id: r for r in judge_lines(spark.createDataFrame(rows, COLUMNS)).select("row.doc_id", "base_failed", "kept", "clean_text").collect()}
    assert found[0].kept and found[0].clean_text == short + prose
    for i in range(1, len(menus) + 1):
        assert not found[i].base_failed and not found[i].kept and not found[i].clean_text.strip()
        assert "Item" not in found[10 + i].clean_text and prose in found[10 + i].clean_text


def test_verse_code_and_lists_are_kept(spark):
    verse = "\n".join(f"The tide {w} over\nA boat named {w}\n" for w in "runs turns falls waits climbs sleeps bends rests".split())
    code = "\n".join(f"value{i} = read({i})\nprint(value{i})" for i in range(20))
    towns = "\n".join(f"Harbour{i} {1000 + i}" for i in range(40))
    rows = [(i, text, None) for i, text in enumerate((verse, code, towns))]
    found = judge_lines(spark.createDataFrame(rows, COLUMNS)).select("row.doc_id", "kept", "clean_text").collect()
    assert all(r.kept and r.clean_text == rows[r.doc_id][1] for r in found) and len(found) == 3


def test_classifier_on_labels_it_has_not_seen(spark, root):
    tables = f"{root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = document_quality(spark, tables).join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert judged.n > 50 and judged.right > 0.95


def test_classifier_with_odd_rows(spark, texts):
    rows = spark.createDataFrame(texts, COLUMNS)
    for labels in ([], [(1, 1), (None, 0), (2, None)], [(9002, 0), (9004, 1), (9007, 1)]):
        model = train(rows, spark.createDataFrame(labels, "doc_id int, quality int"))
        found = score(rows, model).collect()
        assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)


def test_scoring_leaves_all_but_the_texts_in_spark(spark, texts):
    rows = spark.createDataFrame(texts, COLUMNS)
    model = train(rows, spark.createDataFrame([(9002, 0), (9004, 1)], "doc_id int, quality int"))
    # Calendar intervals can't be sent to Python.
    whole = rows.select(F.struct("doc_id", F.expr("make_interval(0, 1, 0, doc_id)").alias("age"), "text").alias("row"), "text")
    kept = score(whole, model, "row").where("score >= 0").select("row.doc_id", "row.text")
    assert sorted(map(str, kept.collect())) == sorted(map(str, rows.select("doc_id", "text").collect()))


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    items = spark.createDataFrame([], "item_id string, text string")
    assert similar_texts(none).count() == judge_lines(none).count() == mark_passages(none, items).count() == 0
