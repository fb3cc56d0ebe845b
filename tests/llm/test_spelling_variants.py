"""Spelling groups against a plain comparison of all words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pedalflow.llm.spelling_variants import group_spellings, near_words, word_runs

# Words made up for the test: edits at every place, repeated letters, accents, chains and ties.
WORDS = {"planet": 40, "planets": 9, "plante": 3, "plamet": 5, "lanet": 3, "pplanet": 3, "plannet": 4, "palnet": 3, "planète": 3, "übung": 7, "ubung": 3, "aaaaa": 8, "aaaaaa": 4, "aaaaaaa": 3, "river": 6, "rider": 6, "riper": 3, "short": 2, "four": 50, "lonely": 3}


def near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    by_size = defaultdict(list)
    for word in kept:
        by_size[len(word)].append(word)
    beside = {w: [v for k in (-1, 0, 1) for v in by_size[len(w) + k] if near(w, v)] for w in kept}
    best = {w: min(v, key=lambda x: (-kept[x], x), default=None) for w, v in beside.items()}
    form = {w: v if v and kept[v] >= 2 * kept[w] else None for w, v in best.items()}
    found = set()
    for word in kept:
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, kept[word], len(beside[word]), kept.get(form[word])))
    return found


def test_groups_equal_a_plain_comparison(spark):
    rows = [(w, 1) for w, n in WORDS.items() for _ in range(n)] + [(None, 1), ("", 1)]
    found = group_spellings(spark.createDataFrame(rows, "word string, n int")).collect()
    assert Counter(map(tuple, found)) == Counter(plain_groups(WORDS))


def test_words_of_stored_documents(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet").limit(60)
    texts = [r.text or "" for r in documents.select("text").collect()]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    found = group_spellings(word_runs(documents)).collect()
    assert len(found) > 100 and Counter(map(tuple, found)) == Counter(plain_groups(counts))


def test_each_pair_comes_once(spark):
    found = near_words(spark.createDataFrame([(w, n) for w, n in WORDS.items()], "word string, n long")).collect()
    assert Counter(frozenset((r.a, r.b)) for r in found) == Counter({frozenset((a, b)) for a in WORDS for b in WORDS if len(min(a, b, key=len)) > 1 and near(a, b)})


def test_empty_and_odd_rows(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert group_spellings(word_runs(none)).isEmpty()
    odd = spark.createDataFrame([(None, "Same, same; SAME same5same"), (1, None), (1, "")], "doc_id int, text string")
    assert [r.word for r in word_runs(odd).collect()] == ["same"] * 5


def test_stored_words_are_not_gathered_to_find_pairs(spark, scratch_dir, capsys):
    spark.createDataFrame([(w, n) for w, n in WORDS.items()], "word string, n long").write.parquet(f"{scratch_dir}/words")
    near_words(spark.read.parquet(f"{scratch_dir}/words")).explain()
    assert "Broadcast" not in capsys.readouterr().out
