"""Byte-pair encoding against a reference library, and piece counts against plain greedy matching."""

from __future__ import annotations

import os

import pytest
import tiktoken

from pedalflow.llm.byte_pairs import SPLIT_PATTERN, BytePairs, decode, encode
from pedalflow.llm.piece_counts import WORD_END, LongestMatch, count_pieces

# Texts made up for the test, with odd white space, scripts and lengths.
TEXTS = [None, "", " ", "Hello world's end", "naïve  über\n\n\tcafé 12345", "日本語のテキスト 🎉🎉", "x" * 3000, "abcabc" * 400, "<|endoftext|> don't", "a b\r\n c   ", "The the THE", "The the THE"]


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairs.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_encodes_as_the_library_does_and_decodes_to_the_same_bytes(spark, vocabulary):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in vocabulary.tokens.items()}, special_tokens={})
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id int, text string, tokens int")
    found = {r.doc_id: r for r in decode(encode(rows, vocabulary), vocabulary).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert bytes(found[i].tokens) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert bytes(found[i].decoded).decode() == (text or "")


def test_empty_table(spark, vocabulary):
    assert encode(spark.createDataFrame([], "doc_id int, text string"), vocabulary).count() == 0


def test_piece_counts_equal_greedy_longest_match(spark):
    automaton = LongestMatch.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    small = LongestMatch([(97,), (98,), (97, 98, 99, 100), (98, 99), (99,), (100,), (97, 98), (WORD_END,), (100, WORD_END)])
    assert [small.count(w) for w in (b"a", b"abcd", b"abcc", b"abcabd", b"z")] == [2, 2, 4, 4, 1]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_pieces(rows, automaton).collect()}
    assert found[0] == found[1] == found[2] == (0, 0)
    assert found[10] == (3, 3)
    assert len(found) == len(TEXTS)
    above = {node: key for key, node in automaton.next.items()}
    pieces = set()
    for node in above:
        if automaton.links[node] == 0 and automaton.popped[node] == 1:
            word, at = [], node
            while at:
                at, symbol = divmod(above[at], 257)
                word.append(symbol)
            pieces.add(tuple(reversed(word)))
    for word in ("unbelievable", "thhaeaou", "naïveté", "xqzzyzx", "erblyndingtion"):
        rest, n = (*word.encode(), WORD_END), 0
        while rest:
            size = next(k for k in range(len(rest), 0, -1) if rest[:k] in pieces)
            rest, n = rest[size:], n + 1
        assert automaton.count(word.encode()) == n


def test_words_whose_last_piece_has_no_word_end_form_count_all_pieces():
    automaton = LongestMatch.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert [automaton.count(w.encode()) for w in ("für", "für" * 50, "ciónciónciónue")] == [2, 100, 9]
